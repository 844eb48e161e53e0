"""Mappings from each partner's sales feed to the ten fields of the common sales schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from ledgerlens.sources.schemas import (
    APPLE_FEED,
    CABLE_FEED,
    GOOGLE_FEED,
    PRICE_TYPE,
    TableSchema,
)

_SALE_TYPES = {
    "vendor_id": "STRING",
    "units": "INT",
    "customer_price": PRICE_TYPE,
    "royalty_price": PRICE_TYPE,
    "sale_ts": "TIMESTAMP_NTZ",
    "currency": "STRING",
    "country_code": "STRING",
    "product_type": "STRING",
    "flavor": "STRING",
    "provider": "STRING",
}
SALE_FIELDS = tuple(_SALE_TYPES)
# DDL schema for the feed name and the sale fields.
SALE_COLUMNS = ", ".join(
    ["feed STRING", *(f"{name} {data_type}" for name, data_type in _SALE_TYPES.items())]
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A partner's schema and column mapping. Unmapped sale fields use the source column of the same name."""

    name: str
    schema: TableSchema
    # Sale field -> source column.
    renamed: Mapping[str, str]
    # Sale field -> constant value, for fields that the partner does not report.
    constants: Mapping[str, str | int] = field(default_factory=dict)
    # Sale field -> mapping from partner codes to standard codes.
    codes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


_UNIT_SALES_COLUMNS = {
    "vendor_id": "vendor_identifier",
    "sale_ts": "download_date_pst",
    "currency": "customer_currency",
    "product_type": "product_type_identifier",
    "flavor": "asset_content_flavor",
}

APPLE = Feed("apple", APPLE_FEED, _UNIT_SALES_COLUMNS)
CABLE = Feed("cable", CABLE_FEED, _UNIT_SALES_COLUMNS)
GOOGLE = Feed(
    "google",
    GOOGLE_FEED,
    renamed={
        "vendor_id": "vendor_upc",
        "customer_price": "retail_price_usd",
        "royalty_price": "final_partner_earnings_usd",
        "sale_ts": "transaction_date",
        "country_code": "country",
        "product_type": "transaction_type",
        "flavor": "resolution",
        "provider": "purchase_location",
    },
    constants={"units": 1, "currency": "USD"},
    codes={"product_type": {"VOD": "D", "EST": "M"}},
)

FEEDS = (APPLE, CABLE, GOOGLE)


def get_feed(name: str) -> Feed:
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    if name not in feeds_by_name:
        raise ValueError(
            f"a feed must be one of {', '.join(feeds_by_name)}, not {name!r}"
        )
    return feeds_by_name[name]


class FeedLocation(NamedTuple):
    """A landing folder and the name of the feed whose layout its files use."""

    layout: str
    folder: str

    @classmethod
    def parse(cls, text: str) -> "FeedLocation":
        """Parse a 'layout=folder' string."""
        return cls(*text.split("=", 1))
