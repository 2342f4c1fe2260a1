"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lossbook.operators.lookup import BROADCAST_LIMIT_SETTING
from lossbook.schemas import INPUT_SCHEMAS
from lossbook.session import build_session
from lossbook.sources.tables import table_path
from lossbook.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import Rows, settings, write_input

# On small inputs, the optimizing JIT, file listing jobs and checksum files only add overhead.
SMALL_INPUT_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session, deliberately in a time zone with daylight saving time."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            **SMALL_INPUT_SETTINGS,
        },
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty temporary warehouse."""
    return Warehouse.temporary(spark)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with broadcast lookup joins and once with salted joins."""
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: "-1"} if request.param == "salted" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory (about 10,000 incidents)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the large sample data directory (about 100,000 incidents)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    return _create_data_dir(tmp_path_factory, generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table is empty."""
    return _create_data_dir(tmp_path_factory, dict.fromkeys(INPUT_SCHEMAS, []))


def _create_data_dir(
    tmp_path_factory: pytest.TempPathFactory, tables: dict[str, Rows]
) -> str:
    data_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in tables.items():
        write_input(table_path(data_dir, name), name, rows)
    return data_dir
