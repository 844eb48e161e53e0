"""Change detection for incremental loads: find delivered rows not yet applied to the target table.

A delivery is the set of rows with the same feed and ``received_at``. It may span several files that arrive at any
time and in any order, so ``n_rows`` and ``checksum`` are tracked per delivery and file. All DataFrames in this
module have the ``DELIVERY_FILE_KEY`` columns.
"""

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import exprs
from ledgerlens.sources.feeds import SALE_FIELDS

DELIVERY_FILE_KEY = ("feed", "received_at", "file_name")

_DELIVERY_WINDOW = "OVER (PARTITION BY feed, received_at)"


def compute_fingerprints(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Hash each sale into a ``fingerprint``. Null indicators are included because ``xxhash64`` skips nulls."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in SALE_FIELDS)
    return sales.selectExpr(
        *DELIVERY_FILE_KEY, *extra_cols, f"xxhash64({hash_inputs}) AS fingerprint"
    )


def summarize_delivery_files(fingerprints: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the row count and checksum of each delivery file.

    Checksums are additive, so a delivery's total is independent of row order and of how rows are split into files.
    """
    agg_exprs = exprs(
        "count(*) AS n_rows", "sum(CAST(fingerprint AS DECIMAL(38, 0))) AS checksum"
    )
    return fingerprints.groupBy(*DELIVERY_FILE_KEY, *extra_keys).agg(*agg_exprs)


def find_changed_delivery_files(
    current_files: DataFrame, applied_files: DataFrame
) -> DataFrame:
    """Return delivery files that are new (null ``n_applied``), archived (null ``n_rows``) or modified.

    Deliveries with unchanged rows are excluded, even if the rows moved between files. A file recorded without a
    checksum is compared by name and row count only.
    """
    recorded = applied_files.selectExpr(
        *DELIVERY_FILE_KEY, "n_rows AS n_applied", "checksum AS applied_checksum"
    )
    return (
        current_files.join(recorded, list(DELIVERY_FILE_KEY), "full")
        .where("NOT n_rows <=> n_applied OR checksum != applied_checksum")
        .selectExpr("*", f"{_same_rows_condition('true')} AS complete")
        .where("NOT complete")
        .drop("complete")
    )


def find_new_delivery_files(
    changed_files: DataFrame, current_hashes: DataFrame, applied_hashes: DataFrame
) -> DataFrame:
    """Return the files in the materialized ``changed_files`` that still need to be applied.

    A new file extends its delivery if it shares no sales with an archived file. New files containing exactly the
    sales of archived files are a rewrite and are skipped. For any other change to a delivery, new rows cannot be
    distinguished from applied rows, so the files are flagged as ``unclear``.
    """
    columns = [*DELIVERY_FILE_KEY, "n_rows", "checksum"]
    ambiguous_expr = f"count(n_rows) {_DELIVERY_WINDOW} > 0 AND count(n_applied) {_DELIVERY_WINDOW} > 0 AS in_doubt"
    ambiguous = changed_files.selectExpr("*", ambiguous_expr).where("in_doubt")
    if ambiguous.isEmpty():
        return changed_files.where("n_rows IS NOT NULL").selectExpr(
            *columns, "false AS unclear"
        )
    incoming = current_hashes.join(
        ambiguous.where("n_rows IS NOT NULL"), list(DELIVERY_FILE_KEY), "left_semi"
    )
    archived = applied_hashes.join(
        ambiguous.where("n_applied IS NOT NULL"), list(DELIVERY_FILE_KEY), "left_semi"
    )
    untraceable_expr = f"bool_or(n_applied IS NOT NULL AND (n_rows IS NOT NULL OR applied_checksum IS NULL)) {_DELIVERY_WINDOW}"
    return (
        changed_files.join(
            _find_overlapping_files(incoming, archived), list(DELIVERY_FILE_KEY), "left"
        )
        .fillna({"overlapping": False})
        .selectExpr(
            "*",
            f"overlapping AND {_same_rows_condition('overlapping')} AS rewritten",
            f"{untraceable_expr} AS untraceable",
        )
        .where("n_rows IS NOT NULL AND NOT rewritten")
        .selectExpr(*columns, "overlapping OR untraceable AS unclear")
    )


def _find_overlapping_files(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the delivery files in either input that share at least one sale with the other input."""
    join_keys = ["feed", "received_at", "fingerprint"]
    common = incoming.join(archived, join_keys, "left_semi").unionByName(
        archived.join(incoming, join_keys, "left_semi")
    )
    return common.selectExpr(*DELIVERY_FILE_KEY, "true AS overlapping").distinct()


def _same_rows_condition(file_filter: str) -> str:
    """Build a SQL predicate that checks whether a delivery's current and applied totals are equal.

    Row counts and checksums are summed over the files matching ``file_filter``.
    """
    return " AND ".join(
        f"sum(IF({file_filter}, {current}, NULL)) {_DELIVERY_WINDOW} <=> sum(IF({file_filter}, {applied}, NULL)) {_DELIVERY_WINDOW}"
        for current, applied in (
            ("n_rows", "n_applied"),
            ("checksum", "applied_checksum"),
        )
    )
