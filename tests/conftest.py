"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory with sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from copyproof.operators import key_buckets
from copyproof.session import build_session
from tests.rough_tables import write_dirty_tables
from tests.tiny_billing import write_tiny_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # For many short jobs, the JVM's optimising compiler costs more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "copyproof-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.maxPlanStringLength": "10000000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest billing database, with many extra data errors injected into its replica."""
    tmp_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_dir, tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def tiny_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A billing database with only a few rows."""
    tmp_dir = tmp_path_factory.mktemp("tiny")
    write_tiny_tables(data_dir, tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_buckets(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the minimum bucket size so small tables span many key buckets, as large ones do."""
    monkeypatch.setattr(key_buckets, "MIN_BUCKET_ROWS", 4)
