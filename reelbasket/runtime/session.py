"""Build a SparkSession with the recommended configuration."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prolific people and long-running series can cause heavily skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let the cost-based optimizer use the row counts and column statistics of named tables.
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
    # Iterative jobs checkpoint every iteration, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Streaming deduplication keeps every key in state, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many short, similar plans, so codegen and call-site capture overhead adds up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SIZE_UNITS = "bkmgtp"


def build_session(
    app_name: str = "reelbasket",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_size_setting_bytes(spark: SparkSession, config_key: str) -> int:
    """Return a size setting such as ``128m`` in bytes. A negative value means disabled."""
    setting = spark.conf.get(config_key).strip().lower()
    number, unit = re.match(rf"(-?\d+)([{_SIZE_UNITS}]?)", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit or "b")
