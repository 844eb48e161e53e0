"""File listing, inspection and pruning for any file system that Spark supports.

All I/O runs in the JVM, through Hadoop file systems and with the session's credentials.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.expressions import is_in
from ledgerlens.sources.storage import list_source_files, new_scratch_path

# Fingerprint of a file version. Spark evaluates filters on it against the listing and never opens pruned files.
FILE_STAMP_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

# Prevent Spark from splitting large files or packing small files into one task.
_ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def list_file_stamps(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``file_stamp`` of every file at a path, without opening any."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", f"{FILE_STAMP_EXPR} AS file_stamp")
    )


def file_stamp_filter(files: DataFrame, stamp_expr: str = FILE_STAMP_EXPR) -> str:
    """Build a predicate matching ``stamp_expr`` to any ``file_stamp`` in ``files``. It inlines one literal per file."""
    return is_in(
        stamp_expr,
        sorted(stamp for (stamp,) in files.select("file_stamp").distinct().collect()),
    )


def read_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``file_stamp`` and first ``line`` (up to the line feed) of every file in a folder.

    Executors read one buffer per file, regardless of its size. Compressed files are decompressed, a byte order mark
    is stripped, and an empty file yields an empty line.
    """
    # Other threads may be planning scans in this session, so apply the settings to a clone.
    cloned_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.cloneSession(),
        _ONE_TASK_PER_FILE_SETTINGS,
    )
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = cloned_session.read.text(folder, lineSep="\n")
    lines_df = text_df.selectExpr(
        _uri_path_expr("_metadata.file_path"), FILE_STAMP_EXPR, "value"
    ).toDF("path", "file_stamp", "line")
    paths_df = list_source_files(text_df).selectExpr(f"{_uri_path_expr('uri')} AS path")
    result_df = paths_df.join(
        _first_row_per_partition(lines_df), "path", "left"
    ).fillna("", "line")
    scratch_path = new_scratch_path(spark)
    result_df.write.parquet(scratch_path)
    return spark.read.schema(result_df.schema).parquet(scratch_path)


def _uri_path_expr(uri_col: str) -> str:
    return f"url_decode(replace(parse_url({uri_col}, 'PATH'), '+', '%2B'))"


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return each partition's first row, using a LocalLimit without its GlobalLimit so that every task stops early."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )
