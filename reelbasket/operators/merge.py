"""Upserts and row-level diffs for immutable tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.conditions import all_true_names
from reelbasket.operators.numbering import top_k_per_key
from reelbasket.runtime.staging import StagedFrame

MERGE_ACTIONS = ("inserted", "updated", "unchanged", "kept")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_k_per_key(df, key_cols, order_by, 1).drop("place")


def upsert_rows(target: DataFrame, source: StagedFrame, key: str) -> DataFrame:
    """Upsert whole rows by key. Columns found only in ``source`` are null in untouched rows."""
    untouched = target.join(source.lookup.select(key), key, "left_anti")
    return untouched.unionByName(source.frame, allowMissingColumns=True)


def merge_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows by key and record each row's outcome in ``merge_action``.

    The action is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the key is absent from
    ``source``. Keys must be unique on both sides.
    """
    values = F.struct(*(column for column in target.columns if column != key))
    old, new = F.col("old"), F.col("new")
    joined = target.select(key, values.alias("old")).join(
        source.select(key, values.alias("new")), key, "full"
    )
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        key, F.coalesce(new, old).alias("row"), action.alias("merge_action")
    )
    return merged.select(key, "row.*", "merge_action")


def diff_rows(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Return the keys that are ``missing`` from ``actual``, ``unexpected`` in it, or ``changed``.

    ``fields`` lists the columns that differ in a changed row. Keys must be unique on both sides.
    """
    value_cols = [column for column in expected.columns if column != key]
    expected_row = F.col("wanted")
    actual_row = F.col("found")
    joined = expected.select(key, F.struct(*value_cols).alias("wanted")).join(
        actual.select(key, F.struct(*value_cols).alias("found")), key, "full"
    )
    diff_type = F.when(actual_row.isNull(), "missing").when(
        expected_row.isNull(), "unexpected"
    )
    mismatches = {
        name: diff_type.isNull() & ~expected_row[name].eqNullSafe(actual_row[name])
        for name in value_cols
    }
    return joined.filter(~expected_row.eqNullSafe(actual_row)).select(
        key,
        diff_type.otherwise("changed").alias("finding"),
        all_true_names(mismatches).alias("fields"),
    )
