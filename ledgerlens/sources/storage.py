"""Shared storage for intermediate results, under the folder that ``spark.checkpoint.dir`` names.

What is kept here outlives any executor, so a job that loses one resumes from it. It is removed
when the application ends.
"""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_SETUP = threading.Lock()
_SCRATCH_FOLDERS: dict[tuple[SparkContext, str], str] = {}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    _get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # Spark would otherwise leave this checkpoint directory behind when the application exits.
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    file_system, path = _resolve_hadoop_path(rows.sparkSession, checkpoint_dir)
    file_system.deleteOnExit(path)
    return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to get column pruning and accurate size estimates for joins."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession))


@dataclass(frozen=True)
class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.location.rpartition("/")[0])

    @property
    def full_location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        file_system, path = self._located()
        return file_system.makeQualified(path).toString()

    def matching(self, pattern: str) -> list["Folder"]:
        """Return glob matches under this directory, sorted by path. The directory's own path is matched literally."""
        paths = glob_paths(self.spark, f"{no_pattern(self.location)}/{pattern}")
        return [Folder(self.spark, path) for path in sorted(paths)]

    def names(self) -> list[str]:
        return [entry.location.rpartition("/")[2] for entry in self.matching("*")]

    def exists(self) -> bool:
        file_system, path = self._located()
        return file_system.exists(path)

    def make(self) -> None:
        file_system, path = self._located()
        file_system.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist. Hadoop would otherwise nest this directory inside it."""
        file_system, path = self._located()
        target.parent.make()
        if target.exists() or not file_system.rename(path, target._located()[1]):
            raise OSError(f"cannot rename {self.location} to {target.location}")

    def remove(self) -> None:
        """Delete recursively. Only use this on a directory that the caller created."""
        file_system, path = self._located()
        file_system.delete(path, True)

    def _located(self):
        return _resolve_hadoop_path(self.spark, self.location)


class TempWorkspace:
    """Context manager for a temporary directory that holds one operation's intermediate tables.

    The directory is deleted on exit, so persist any results elsewhere first, e.g. with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        Folder(self.spark, self._folder).remove()

    def path(self) -> str:
        """Return a new unique path in the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame in the workspace to truncate its lineage."""
        return _write_and_read(rows, self.path())


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path in the application's scratch directory, which is deleted on exit."""
    return f"{_get_or_create_scratch_folder(spark)}/{uuid.uuid4().hex}"


def no_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    # Join the paths into one string to fetch them from the JVM in a single Py4J call.
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        if paths
        else []
    )


def list_source_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty files, without collecting the paths into Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def resolve_task_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop location to a PyArrow file system and path for use in a Python task."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host or ''}{quote(path)}"
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _SETUP:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ledgerlens-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_or_create_scratch_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    with _SETUP:
        if (spark.sparkContext, shared_dir) not in _SCRATCH_FOLDERS:
            file_system, path = _resolve_hadoop_path(
                spark, f"{shared_dir}/ledgerlens-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _SCRATCH_FOLDERS[spark.sparkContext, shared_dir] = path.toString()
        return _SCRATCH_FOLDERS[spark.sparkContext, shared_dir]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a location, using the session's mounts and credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
