import os
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlens.session import build_session, changed_settings
from tests.builders import ALL_TABLES, CLUSTER_SETTINGS, inject_dirty_data, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny plans once each, so the optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            # Solvers run hundreds of tiny Python tasks; Unix domain sockets avoid TCP latency on each one.
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.unix.domain.socket.dir": "/tmp",
            "spark.ui.showConsoleProgress": "false",
            # This zone has DST transitions at midnight, which exposes any conversion of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def settings(spark):
    """Provide a context manager that temporarily overrides session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def as_on_a_cluster(settings):
    with settings(CLUSTER_SETTINGS):
        yield


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only this Spark session can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """Provide the sample data with injected nulls, duplicate rows and values copied between rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    for name in ALL_TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            table if name.endswith("_files") else inject_dirty_data(table),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
