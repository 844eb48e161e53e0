"""Streaming jobs for city statistics, where records supersede one another in ``row_ord`` order."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.expressions import is_in
from ledgerlens.operators.market import correlation
from ledgerlens.operators.market.cities import ENTRY_KEY, get_latest_values
from ledgerlens.operators.market.correlation import MOMENT_COLUMNS, PAIR_KEY
from ledgerlens.plans.market import MarketStudy
from ledgerlens.policy import STANDARD_LAYOUT, StoreLayout
from ledgerlens.sources.batch_tables import UpsertTable, hash_partition_expr
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.schemas import CITY_STATISTICS
from ledgerlens.sources.storage import Folder, TempWorkspace, materialize
from ledgerlens.sources.tables import TableReader
from ledgerlens.streaming.runner import run_available_now, build_foreach_batch_writer

_SHARD_COLUMNS = f"measure STRING, statistic STRING, shard INT, {MOMENT_COLUMNS}"
_RESULT_COLUMNS = "measure STRING, statistic STRING, n_cities BIGINT, r DOUBLE"


def stream_city_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    city_buckets: int = 32,
) -> DataFrame:
    """Maintain the latest record per city and statistic, by ``row_ord`` rather than arrival order.

    Each micro-batch writes only to its cities' buckets. ``city_buckets`` is fixed on the first run.
    """
    outputs = Outputs(spark, out_dir)
    latest_df = get_latest_values(
        TableReader(spark, data_dir).stream(CITY_STATISTICS, files_per_batch)
    )
    path = outputs.path("current_statistics")
    # Tables created before this setting existed have a single bucket.
    num_buckets = outputs.fixed_setting(
        "city_buckets", 1 if Folder(spark, path).exists() else city_buckets
    )
    table = UpsertTable(
        spark,
        path,
        latest_df.schema,
        ENTRY_KEY,
        hash_partition_expr(["city"], num_buckets),
    )

    def upsert_batch(
        updates_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        table.write(batch_id, workspace.store(updates_df))

    run_available_now(
        outputs, current_statistics=build_foreach_batch_writer(latest_df, upsert_batch)
    )
    return table.read()


def stream_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
    files_per_batch: int | None = None,
    city_shards: int = 32,
) -> DataFrame:
    """Incrementally update the correlation between each statistic and each store measure.

    Moments are stored per statistic and city shard. Each micro-batch recomputes the affected shards from
    their current values and merges them with the rest. Subtracting superseded values from running sums
    would be cheaper, but one extreme outlier would leave permanent rounding error in them. ``city_shards``
    is fixed on the first run; set it well above the number of cities per micro-batch.
    """
    market = MarketStudy(spark, data_dir, layout)
    outputs = Outputs(spark, out_dir)
    shard_expr = f"int({hash_partition_expr(['city'], outputs.fixed_setting('city_shards', city_shards))}) AS shard"
    latest_df = get_latest_values(
        market.tables.stream(CITY_STATISTICS, files_per_batch)
    ).selectExpr("*", shard_expr)
    measures_df = materialize(
        market.measures.selectExpr("*", shard_expr).orderBy("shard")
    )
    measure_names = market.measure_names
    values_table = UpsertTable(
        spark, outputs.path("city_values"), latest_df.schema, ENTRY_KEY, part="shard"
    )
    moments_table = UpsertTable(
        spark, outputs.path("correlation_moments"), _SHARD_COLUMNS, [*PAIR_KEY, "shard"]
    )
    results_table = UpsertTable(
        spark, outputs.path("correlations"), _RESULT_COLUMNS, PAIR_KEY
    )

    def update_correlations(
        updates_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        updates_df = workspace.store(updates_df.repartition("shard"))
        values_table.write(batch_id, updates_df)
        shard_values_df = values_table.read(
            matching=updates_df.select("statistic", "shard").distinct()
        )
        shard_measures_df = measures_df.where(
            is_in("shard", sorted(values_table.parts_of(updates_df)))
        ).drop("shard")
        moments_table.write(
            batch_id,
            correlation.compute_pair_moments(
                shard_values_df, shard_measures_df, "shard"
            ),
        )
        moments_df = moments_table.read(
            matching=updates_df.select("statistic").distinct()
        )
        results_table.write(
            batch_id,
            correlation.cross_correlation(
                correlation.merge_moments(moments_df, PAIR_KEY), measure_names
            ),
        )

    run_available_now(
        outputs, correlations=build_foreach_batch_writer(latest_df, update_correlations)
    )
    return results_table.read()
