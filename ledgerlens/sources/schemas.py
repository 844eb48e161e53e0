"""Input table schemas: column names, data types, and the corresponding headers in partner files."""

from collections.abc import Iterable
from dataclasses import dataclass


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    # Column header in source sheets and CSV files; None for columns added during ingestion.
    header: str | None = None
    required: bool = True


@dataclass(frozen=True)
class TableSchema:
    name: str
    fields: tuple[Field, ...]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def delivered(self) -> list[Field]:
        """The fields required in a source sheet or CSV file."""
        return [field for field in self.fields if field.header and field.required]


def require_columns(
    source: str, actual_columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise if required columns are missing. Spark would otherwise read them as nulls, understating amounts."""
    missing = sorted(set(required) - set(actual_columns))
    if missing:
        raise MissingColumnError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def _unit_sales_fields(customer_price_header: str) -> tuple[Field, ...]:
    return (
        Field("vendor_identifier", "STRING", "Vendor Identifier"),
        Field("units", "INT", "Units"),
        Field("customer_price", PRICE_TYPE, customer_price_header),
        Field("royalty_price", PRICE_TYPE, "Royalty Price"),
        Field("download_date_pst", "TIMESTAMP_NTZ", "Download Date (PST)"),
        Field("customer_currency", "STRING", "Customer Currency"),
        Field("country_code", "STRING", "Country Code"),
        Field("product_type_identifier", "STRING", "Product Type Identifier"),
        Field("asset_content_flavor", "STRING", "Asset/Content Flavor"),
        Field("provider", "STRING", "Provider"),
    )


PRICE_TYPE = "DECIMAL(12,4)"
COST_TYPE = "DECIMAL(18,6)"
FRACTION_TYPE = "DECIMAL(7,6)"
EXCHANGE_RATE_TYPE = "DECIMAL(18,10)"

_REMARK = Field("remark", "STRING", "remark", required=False)
_RECEIVED_AT = Field("received_at", "TIMESTAMP_NTZ")

APPLE_FEED = TableSchema(
    "apple_feed",
    (
        *_unit_sales_fields("Customer Price"),
        _REMARK,
        Field("report_file", "STRING"),
        _RECEIVED_AT,
    ),
)
CABLE_FEED = TableSchema(
    "cable_feed", (*_unit_sales_fields("CUSTOMER PRICE"), _REMARK, _RECEIVED_AT)
)
GOOGLE_FEED = TableSchema(
    "google_feed",
    (
        Field("vendor_upc", "STRING", "Vendor UPC"),
        Field("resolution", "STRING", "Resolution"),
        Field("retail_price_usd", PRICE_TYPE, "Retail Price (USD)"),
        Field("purchase_location", "STRING", "Purchase Location"),
        Field("transaction_type", "STRING", "Transaction Type"),
        Field("transaction_date", "TIMESTAMP_NTZ", "Transaction Date"),
        Field("country", "STRING", "Country"),
        Field("final_partner_earnings_usd", PRICE_TYPE, "Final Partner Earnings (USD)"),
        _REMARK,
        _RECEIVED_AT,
    ),
)
TITLE_CONTRACTS = TableSchema(
    "title_contracts",
    (
        Field("vendor_id", "STRING", "Vendor Identifier"),
        Field("region", "STRING", "Region"),
        Field("title", "STRING", "Titles"),
        Field("rights_holder", "STRING", "Rights Holder"),
        Field("regime", "STRING", "Regime"),
        Field("commission", FRACTION_TYPE, "Comissão"),
        Field("tax_withholding", FRACTION_TYPE, "Tax Witholding"),
        Field("now_tax", FRACTION_TYPE, "NOW Tax"),
        Field("start_date", "DATE", "Mês Início Fiscal"),
        Field("end_date", "DATE", "End Date"),
    ),
)
RECOUPABLE_COSTS = TableSchema(
    "recoupable_costs",
    (
        Field("cost_date", "DATE", "Date"),
        Field("vendor_id", "STRING", "Vendor Identifier"),
        Field("title", "STRING", "Titles"),
        Field("rights_holder", "STRING", "Rights Holder"),
        Field("region", "STRING", "Region"),
        Field("encoding_usd", COST_TYPE, "Encoding U$"),
        Field("media_usd", COST_TYPE, "Media U$"),
    ),
)
COUNTRY_REGIONS = TableSchema(
    "country_regions",
    (
        Field("country_code", "STRING", "Country Code"),
        Field("region", "STRING", "Region"),
    ),
)
FX_RATES = TableSchema(
    "fx_rates",
    (
        Field("currency", "STRING", "Customer Currency"),
        Field("rate_month", "DATE", "Month"),
        Field("exchange_rate", EXCHANGE_RATE_TYPE, "Exchange Rate"),
    ),
)
TAX_REGIMES = TableSchema(
    "tax_regimes",
    (
        Field("regime", "STRING", "Regime"),
        Field("tax_year", "INT", "Year"),
        Field("domestic_rate", FRACTION_TYPE, "Brasil"),
        Field("offshore_rate", FRACTION_TYPE, "Offshore"),
    ),
)
CITY_STATISTICS = TableSchema(
    "city_statistics",
    (
        Field("row_ord", "BIGINT"),
        Field("source_file", "STRING", required=False),
        Field("city", "STRING", "City"),
        Field("statistic", "STRING", "City Statistic"),
        Field("survey_year", "INT", required=False),
        Field("stat_value", "DOUBLE"),
    ),
)
STORE_MEASURES = TableSchema(
    "store_measures",
    (
        Field("row_ord", "BIGINT"),
        Field("source_file", "STRING"),
        Field("city", "STRING", "City"),
        Field("measure", "STRING", "Business Measure"),
        Field("measure_value", "DOUBLE"),
    ),
)
WORKBOOK_FILES = TableSchema(
    "workbook_files",
    (
        Field("file_id", "BIGINT"),
        Field("file_name", "STRING"),
        Field("file_kind", "STRING"),
        _RECEIVED_AT,
        Field("file_bytes", "BINARY"),
    ),
)
# Workbooks for a company that maintains all of its accounting data in Excel.
BOOK_FILES = TableSchema("book_files", WORKBOOK_FILES.fields)
