"""Property-based tests of ledger invariants."""

from collections import defaultdict
from decimal import Decimal

import hypothesis
import hypothesis.strategies as st

from ledgerlens.functions.money import MONEY_TYPE
from ledgerlens.operators.royalties import ledger
from tests.builders import month
from tests.comparison import assert_same_rows

COLUMNS = f"title STRING, ledger_month DATE, recoupable {MONEY_TYPE}, royalty {MONEY_TYPE}, late BOOLEAN"
AMOUNT_STRATEGY = st.none() | st.integers(-5, 5).map(Decimal)
ENTRIES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("aAb"),
        st.integers(1, 8).map(month),
        AMOUNT_STRATEGY,
        AMOUNT_STRATEGY,
        st.booleans(),
    ),
    min_size=20,
)
with_few_examples = hypothesis.settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)


def brute_force_ledger(entries: list[tuple]) -> list[tuple]:
    monthly_totals = defaultdict(lambda: [0, 0])
    for title, ledger_month, cost, royalty, _ in entries:
        monthly_totals[title, ledger_month][0] += cost or 0
        monthly_totals[title, ledger_month][1] += royalty or 0
    balance = defaultdict(int)
    paid = defaultdict(int)
    rows = []
    for (title, ledger_month), (cost, royalty) in sorted(monthly_totals.items()):
        balance[title] += cost + royalty
        owed = max(balance[title], 0) - paid[title]
        paid[title] += owed
        rows.append(
            (
                "R",
                "H",
                title,
                ledger_month,
                cost,
                royalty,
                cost + royalty,
                balance[title],
                paid[title],
                owed,
            )
        )
    return rows


def make_entries_df(spark, entries: list[tuple]):
    return spark.createDataFrame(entries, COLUMNS).selectExpr(
        "'R' AS region", "'H' AS rights_holder", "*"
    )


@with_few_examples
@hypothesis.given(ENTRIES_STRATEGY)
def test_ledger_continued_from_closing_balances_matches_full_recompute(spark, entries):
    entries_df = make_entries_df(spark, entries)
    before_cutoff = "month(ledger_month) < 5"
    closed_df = ledger.recoupment_ledger(entries_df.where(before_cutoff))
    continued_df = ledger.continue_ledger(
        entries_df.where(f"NOT {before_cutoff}"), ledger.closing_balances(closed_df)
    )
    assert_same_rows(
        closed_df.union(continued_df.drop("brought_forward")),
        brute_force_ledger(entries),
    )


@with_few_examples
@hypothesis.given(ENTRIES_STRATEGY)
def test_upserting_revised_months_matches_full_recompute(spark, entries):
    entries_df = make_entries_df(spark, entries)
    stored_df = ledger.recoupment_ledger(entries_df.where("NOT late"))
    revised_df = ledger.recompute_affected_months(
        stored_df, ledger.aggregate_monthly_ledger(entries_df.where("late"))
    )
    latest_by_key = {
        row[:4]: row for row in [*stored_df.collect(), *revised_df.collect()]
    }
    assert_same_rows(list(latest_by_key.values()), brute_force_ledger(entries))
