"""Exact money arithmetic.

Amounts are decimals with six places, so sums do not depend on partitioning. Every product is rounded
once, halves away from zero.
"""

from ledgerlens.functions.expressions import is_in
from ledgerlens.policy import RoyaltyPolicy

MONEY_TYPE = "DECIMAL(38,6)"


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS {MONEY_TYPE})"


def usd_amount(price: str, units: str, rate: str) -> str:
    """Price times units times exchange rate."""
    # At its natural width the product would be rounded to ten places first, and so rounded twice.
    return cast_money(f"CAST({price} * {units} AS DECIMAL(38,4)) * {rate}")


def apply_rate(amount: str, rate: str) -> str:
    return cast_money(f"{amount} * ({rate})")


def safe_divide(amount: str, divisor: str) -> str:
    """An unrounded quotient, null where the divisor is zero."""
    return f"try_divide(CAST({amount} AS DOUBLE), CAST({divisor} AS DOUBLE))"


def recoupable_cost() -> str:
    """A cost row's total. One missing component makes the whole of it unknown."""
    return cast_money("encoding_usd + media_usd")


def payable_amount(balance: str, change: str) -> str:
    """What is owed when ``change`` brings an account to ``balance``: only the part above zero is paid."""
    return f"(greatest({balance}, 0) - greatest({balance} - ({change}), 0))"


def by_tax_class(policy: RoyaltyPolicy, domestic: str, offshore: str) -> str:
    """One of two values by the row's ``provider``, and null for a provider in neither class."""
    return (
        f"CASE WHEN {is_in('provider', policy.domestic_providers)} THEN {domestic} "
        f"WHEN {is_in('provider', policy.offshore_providers)} THEN {offshore} END"
    )


def tax_class(policy: RoyaltyPolicy) -> str:
    """'domestic', 'offshore' or 'none', by the row's ``provider``."""
    return "coalesce({}, 'none')".format(
        by_tax_class(policy, "'domestic'", "'offshore'")
    )
