from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelbasket.runtime.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.small_dump import write_small_dump
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "ERROR",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g "
            "-XX:+UseParallelGC -Xmn768m"
        ),
    }
    session = build_session("reelbasket-tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with automatic broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_dump_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_small_dump(tmp_path_factory.mktemp("small-dump"))


@pytest.fixture
def reports(caplog: pytest.LogCaptureFixture) -> Callable[[str], list[dict]]:
    """Return a function that lists the reports a job logged during the test, oldest first."""
    caplog.set_level(logging.INFO, "reelbasket")
    return lambda job: [
        record.facts for record in caplog.records if getattr(record, "job", "") == job
    ]
