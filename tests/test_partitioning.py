"""Tests that KeyLayout changes partitioning without changing query results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelbasket.operators import partitioning
from reelbasket.operators.partitioning import KeyLayout
from tests.tables import frame


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_000)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 97 > 0 THEN id % 500 END AS key"
    return spark.range(12_000).selectExpr(key_expr, "id % 10000 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_matches_native_join_with_skewed_null_and_duplicate_keys(spark, rows, how):
    labels = [(0, "a"), (0, "b"), (1, "c"), (1, "c"), (3, None), (None, "d")]
    labels_df = frame(spark, labels, "key long, label string")
    joined_df = KeyLayout.of(rows, "key").join(rows, labels_df, how)
    assert Counter(joined_df.collect()) == Counter(
        rows.join(labels_df, "key", how).collect()
    )


def test_distinct_spreads_skewed_key_across_partitions(rows):
    distinct_df = KeyLayout.of(rows, "key").distinct(rows)
    actual = distinct_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        set(map(tuple, rows.collect()))
    )
    assert max(Counter(row.task for row in actual).values()) < 2_000


@pytest.mark.parametrize("key", ["key", "value"])
def test_aggregate_matches_group_by_with_and_without_skewed_keys(rows, key):
    rows = rows.withColumn("part", F.col("value") % 3)
    actual_df = KeyLayout.of(rows, key).aggregate(
        rows, "part", n=(F.count("*"), F.sum), least=(F.min("value"), F.min)
    )
    expected_df = rows.groupBy("part", key).agg(F.count("*"), F.min("value"))
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
