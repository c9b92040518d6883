"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendmart.session import start_session
from tests.awkward import write_edge_case_library

# Jobs on small tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{SHORT_JOB_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh(spark: SparkSession) -> SparkSession:
    """Return a session in a DST time zone with auto-broadcast, AQE coalescing and ANSI mode off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all input tables with edge cases and hot keys, and return their directory."""
    return write_edge_case_library(
        tmp_path_factory.mktemp("awkward"), undated_loans=True
    )


@pytest.fixture(scope="session")
def awkward_but_dated(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Like ``awkward``, but with valid loan timestamps and statuses so the quality gate passes."""
    return write_edge_case_library(
        tmp_path_factory.mktemp("dated"), undated_loans=False
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "target")
