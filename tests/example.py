"""Synthetic accounting data small enough to verify by hand, with the expected control totals for its close."""

from tests.builders import LOOKUPS, make_contract, make_cost, make_sale

RENTAL = {"customer_price": 8, "royalty_price": 2, "product_type_identifier": "D"}
EXAMPLE_TABLES = LOOKUPS | {
    "title_contracts": [
        make_contract("2016-01-15", "2016-05-10"),
        make_contract(
            "2016-01-01",
            "2016-02-01",
            vendor_id="V2",
            title="Film B",
            rights_holder="Holder Y",
        ),
    ],
    "recoupable_costs": [
        make_cost("2016-01-20", -80, -20),
        make_cost("2016-02-01", 0, 0),
        make_cost("2016-03-03", 0, -50),
        make_cost("2016-05-01", -30, None),
    ],
    "apple_feed": [
        make_sale("2016-01-05", units=100),
        make_sale("2016-05-20", units=50),
        make_sale("2016-01-07", vendor_identifier="V2", royalty_price=0),
        make_sale("2016-01-08", vendor_identifier="V9"),
        make_sale("2016-01-09", vendor_identifier="V9", royalty_price=None),
        make_sale("2012-12-31 23:59:59"),
        make_sale("2016-01-10", country_code="ZZ"),
    ],
    "cable_feed": [
        make_sale("2016-02-10", units=200, provider="NET NOW", **RENTAL),
        make_sale("2016-02-11", units=10, provider="OTHER", **RENTAL),
    ],
    "google_feed": [
        {
            "vendor_upc": "V1",
            "resolution": "HD",
            "retail_price_usd": 80,
            "final_partner_earnings_usd": 50,
            "purchase_location": "YouTube",
            "transaction_type": "GIFT",
            "transaction_date": "2016-04-02",
            "country": "BR",
            "received_at": "2016-04-09",
        }
    ],
}
CONTROL_TOTALS = [
    ("accrual_summary", 4, 172),
    ("royalty_balance", 4, 36),
    ("recoupable_report", 3, -150),
    ("title_running_totals", 4, 305),
    ("sales_without_metadata", 2, None),
    ("titles_without_sales", 1, None),
]
