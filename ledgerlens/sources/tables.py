"""Reader for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_concurrently
from ledgerlens.sources.schemas import TableSchema, require_columns
from ledgerlens.sources.storage import no_pattern


class TableReader:
    """Reads tables using their declared schemas. Extra columns are ignored; missing required columns are an error.

    ``dir_overrides`` maps individual tables to alternative directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        dir_overrides: Mapping[TableSchema, str | None] | None = None,
    ):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._elsewhere = dir_overrides or {}
        self._opened: dict[TableSchema, DataFrame] = {}

    def path(self, schema: TableSchema) -> str:
        return f"{self._folder_of(schema)}/{schema.name}.parquet"

    def read(
        self, schema: TableSchema, checked_files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table. The first read validates the columns of ``checked_files``, or of the file Spark samples."""
        if schema not in self._opened:
            path = self.path(schema)
            for checked_path in (
                [path] if checked_files is None else map(no_pattern, checked_files)
            ):
                require_columns(
                    checked_path,
                    self.spark.read.parquet(checked_path).columns,
                    schema.required,
                )
            self._opened[schema] = self.spark.read.schema(schema.ddl).parquet(path)
        return self._opened[schema]

    def open(self, *schemas: TableSchema) -> None:
        """List files and validate columns for several tables concurrently, so that a job fails fast."""
        pending_schemas = [schema for schema in schemas if schema not in self._opened]
        run_concurrently(
            self.spark, *(partial(self.read, schema) for schema in pending_schemas)
        )

    def stream(
        self, schema: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, treating each new file as a new delivery."""
        try:
            self.read(schema)
        except AnalysisException as error:
            # A directory with no files yet has no schema to validate.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # By default Spark skips files over a week older than the newest one, such as restored files.
        reader = self.spark.readStream.schema(schema.ddl).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Passing the path as a glob lets it be either a single file or a directory.
        return reader.parquet(f"{self._folder_of(schema)}/{{{schema.name}.parquet}}")

    def _folder_of(self, schema: TableSchema) -> str:
        return self._elsewhere.get(schema) or self.folder
