"""Detect documents that differ from their source tables without rebuilding them.

Both sides are reduced to digests: one for a document's scalar columns and one per array entry.
Source hashes are added and stored hashes subtracted, so they cancel if the document is up to date
(Clarke et al., "Incremental multiset hash functions", 2003). Sums are partially aggregated before
the shuffle, so only a few numbers per document are shuffled, regardless of array length. The
128-bit hashes detect accidental differences but are not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.operators.frames import union_all

_SOURCE, _STORED = 1, -1


def compare_with_sources(
    documents: DataFrame, parents: DataFrame, entries: Iterable[DataFrame], key: str
) -> DataFrame:
    """For each ``key`` on either side, flag whether it ``is_current`` and its document ``agrees``.

    A document has the columns of its row in ``parents``, plus array columns. Each DataFrame in
    ``entries`` holds the key, an array column name and a value; null values and unknown keys are
    ignored. A document matches if it equals its parent and holds exactly its entries in strictly
    ascending order. Duplicate source entries also cause a mismatch, which needs further checking.
    """
    array_cols = [name for name in documents.columns if name not in parents.columns]
    cols_by_type = groupby(
        array_cols, lambda name: documents.schema[name].dataType.elementType
    )
    stored_entries = [
        _entries_in_order(documents, key, list(names)) for _, names in cols_by_type
    ]
    digests = union_all(
        [
            _row_digests(parents, key, _SOURCE),
            _row_digests(documents.select(*parents.columns), key, _STORED),
            *(_entry_digests(source.dropna(), key, _SOURCE) for source in entries),
            *(_entry_digests(stored, key, _STORED) for stored in stored_entries),
        ]
    )
    side = F.col("side")
    # Split each hash into signed 32-bit halves to avoid overflow in the sums.
    hash_halves = [
        F.shiftright(F.shiftleft(name, shift), 32)
        for name in ("low", "high")
        for shift in (0, 32)
    ]
    return (
        digests.groupBy(key)
        .agg(
            (F.max(F.when(F.col("is_row"), side)) == _SOURCE).alias("is_current"),
            F.least(*(F.sum(side * half) == 0 for half in hash_halves)).alias("agrees"),
        )
        .filter(F.isnotnull("is_current"))
    )


def _entries_in_order(
    documents: DataFrame, key: str, array_cols: Sequence[str]
) -> DataFrame:
    """Explode the stored arrays, emitting a null for each out-of-order entry or null array."""
    values = F.coalesce("values", F.array(F.lit(None)))
    value, position = F.col("value"), F.col("place")
    is_ascending = (position == 0) | (F.get("values", position - 1) < value)
    return (
        documents.unpivot(key, list(array_cols), "list_name", "values")
        .select("*", F.posexplode(values).alias("place", "value"))
        .select(key, "list_name", F.when(is_ascending, value))
    )


def _row_digests(df: DataFrame, key: str, side: int) -> DataFrame:
    # Spark's hash skips nulls, so add null flags to detect a value moving to an adjacent null column.
    values = [part for name in df.columns for part in (F.isnull(name), F.col(name))]
    return _build_digests(df, key, values, side, is_row=True)


def _entry_digests(entries: DataFrame, key: str, side: int) -> DataFrame:
    renamed = entries.toDF(key, "list_name", "value")
    return _build_digests(
        renamed, key, [F.col("list_name"), F.col("value")], side, is_row=False
    )


def _build_digests(
    df: DataFrame, key: str, values: list[Column], side: int, is_row: bool
) -> DataFrame:
    hashes = (F.xxhash64(F.lit(name), *values).alias(name) for name in ("low", "high"))
    return df.select(
        key, *hashes, F.lit(side).alias("side"), F.lit(is_row).alias("is_row")
    )
