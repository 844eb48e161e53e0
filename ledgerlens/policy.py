"""User-configurable business rules."""

import re
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class RoyaltyPolicy:
    """Rules for sale eligibility, provider taxation and payout currencies."""

    # Sales before this date earn no royalty. The cutoff does not apply to costs.
    first_sale_date: date = date(2013, 1, 1)
    # Providers taxed at a regime's domestic rate, and those taxed at its offshore rate.
    domestic_providers: tuple[str, ...] = ("NET NOW", "GVT")
    offshore_providers: tuple[str, ...] = ("APPLE", "Google Play", "YouTube")
    # Where contract-specific rates apply, these providers use now_tax and all others use withholding.
    now_tax_providers: tuple[str, ...] = ("NET NOW",)
    # Currencies that each USD payment is converted to in the balance report.
    payout_currencies: tuple[str, ...] = ("BRL", "MXN")
    # The sales feeds to read. Unlisted feeds need not exist.
    feeds: tuple[str, ...] = ("apple", "cable", "google")

    def __post_init__(self):
        if not self.feeds:
            raise ValueError("feeds must name at least one feed")
        codes = self.payout_currencies
        if len(set(codes)) < len(codes) or not all(
            re.fullmatch("[A-Z]{3}", code) for code in codes
        ):
            raise ValueError(
                f"payout_currencies must be distinct codes such as 'BRL', not {codes!r}"
            )


@dataclass(frozen=True)
class StoreLayout:
    """Settings for parsing the store sheets of a market study."""

    # Number of rows per city, one per measure.
    block_size: int = 3
    # The measure used as the models' target variable.
    revenue_measure: str = "Faturamento"


STANDARD_POLICY = RoyaltyPolicy()
STANDARD_LAYOUT = StoreLayout()
