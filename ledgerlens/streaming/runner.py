"""Helpers for reading feeds as streams and running streaming queries over all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.operators.royalties.sales import union_feeds
from ledgerlens.plans.books import Books
from ledgerlens.sources.batch_tables import UpsertTable
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import TempWorkspace


def read_conformed_stream(books: Books, files_per_batch: int | None) -> DataFrame:
    """Union all feeds into one stream with the common sales schema."""
    return union_feeds(
        (feed, books.tables.stream(feed.schema, files_per_batch))
        for feed in books.feeds
    )


def build_monthly_writer(sales_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends sales partitioned by month. The file sink's metadata log makes it exactly-once."""
    writer = sales_df.hint("rebalance", "sale_month").writeStream
    return writer.format("parquet").partitionBy("sale_month").option("path", path)


def build_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int, TempWorkspace], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch, its ID and a temporary workspace.

    A micro-batch may be replayed after a restart.
    """

    def process_in_workspace(batch_df: DataFrame, batch_id: int) -> None:
        with TempWorkspace(batch_df.sparkSession) as workspace:
            process_batch(batch_df, batch_id, workspace)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_in_workspace)


def build_upsert_writer(
    aggregate_df: DataFrame, table: UpsertTable
) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of a streaming aggregate into a table."""

    def upsert_batch(
        updates_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        if batch_id in table.batches():
            # A replayed batch is already written, but it must still execute for Spark to commit the aggregation state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_id, updates_df)

    return build_foreach_batch_writer(aggregate_df, upsert_batch)


def run_available_now(outputs: Outputs, **writers: DataStreamWriter) -> None:
    """Run the named streaming queries concurrently until all currently available input is processed.

    Checkpoints are stored in the output directory, which must be kept or deleted as a whole.
    """
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", outputs.path(f"progress/{name}")
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
