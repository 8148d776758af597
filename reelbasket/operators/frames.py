"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_GENERATED_ROWS_PER_TASK = 250_000
_MAX_TASKS = 20_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_label(dfs: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending ``label_col`` with the key of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def repartition_for_fanout(
    rows: DataFrame, n_output_rows: float | None, *key: Column | str
) -> DataFrame:
    """Repartition ``rows`` by ``key`` ahead of a step that expands them to ``n_output_rows``.

    Spark sizes tasks by their input, so a small input with a large output would run in one task.
    """
    n_tasks = min(int(n_output_rows or 0) // _GENERATED_ROWS_PER_TASK, _MAX_TASKS)
    return rows.repartition(n_tasks, *key) if n_tasks > 1 else rows


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small constant DataFrame, such as a dimension, without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def label_frame(spark: SparkSession, column: str, labels: Iterable[str]) -> DataFrame:
    """Create a small single-column DataFrame with one row per label."""
    return literal_frame(
        spark, ({column: label} for label in labels), f"{column} string"
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
