"""The clean sales table, partitioned by month so that each period reads only its own partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.expressions import is_in
from ledgerlens.sources.editions import finish_publishing, publish_partitions
from ledgerlens.sources.feeds import SALE_COLUMNS
from ledgerlens.sources.outputs import SUCCESS_MARKER
from ledgerlens.sources.schemas import MissingColumnError, require_columns
from ledgerlens.sources.storage import Folder

_COLUMNS = f"{SALE_COLUMNS}, received_at TIMESTAMP_NTZ, sale_month DATE"
# The streaming file sink logs committed files here, and Spark reads only those files.
_STREAM_LOG = "_spark_metadata"


class MonthlySales:
    """A sales table written by the ``clean_sales`` job or maintained by ``stream_sales_ingest``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, str(path).rstrip("/"))

    def require_complete(self) -> None:
        """Raise if the table has no commit marker, since a partial write would silently omit sales."""
        if not any(
            (self._folder / marker).exists() for marker in (SUCCESS_MARKER, _STREAM_LOG)
        ):
            raise FileNotFoundError(
                f"{self._folder.location} is not a finished table of monthly sales"
            )

    def replace_months(self, sales: DataFrame) -> DataFrame:
        """Overwrite the month partitions present in the clean ``sales`` in one transaction; return the full table."""
        finish_publishing(self._folder.spark, self._folder.location)
        self.require_complete()
        return publish_partitions(self._folder.location, sales, "sale_month")

    def months(self) -> list[date]:
        """Return the months that have sales, parsed from the partition directory names."""
        partition_dirs = self._folder.matching("sale_month=*")
        return [
            date.fromisoformat(directory.location.rpartition("=")[2])
            for directory in partition_dirs
        ]

    def read(self, feeds: Sequence[str], start_date: date) -> DataFrame:
        """Read the given feeds' sales, validating the columns of the first partition from ``start_date``'s month on."""
        self.require_complete()
        spark = self._folder.spark
        path = self._folder.location
        sales = spark.read.schema(_COLUMNS).parquet(path)
        months = self.months()
        if not months and self._folder.matching("[^_.]*"):
            raise MissingColumnError(f"{path} is not stored by sale_month")
        for month in [month for month in months if month >= start_date.replace(day=1)][
            :1
        ]:
            require_columns(
                path,
                spark.read.parquet(f"{path}/sale_month={month}").columns,
                sales.columns[:-1],
            )
        return sales.where(is_in("feed", feeds))
