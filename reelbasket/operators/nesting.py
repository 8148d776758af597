"""Conversions between child rows and array columns nested in their parent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import collect_sorted_set, array_or_empty


def embed_lists(
    parents: DataFrame, children: DataFrame, key: str, list_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add to each parent one array per expression, holding its distinct non-null child values.

    Children are aggregated before the join, so multiple child tables cannot cause fan-out. Arrays
    are sorted in ascending order, and are empty rather than null when there are no values.
    """
    aggregated = children.groupBy(key).agg(
        *(collect_sorted_set(value).alias(name) for name, value in list_exprs.items())
    )
    non_null_arrays = {name: array_or_empty(F.col(name)) for name in list_exprs}
    return parents.join(aggregated, key, "left").withColumns(non_null_arrays)


def explode_lists(
    documents: DataFrame, key: str, list_cols: Sequence[str], element_col: str
) -> DataFrame:
    """Return ``key``, ``list_name`` and ``element_col`` for each non-null element, in one scan."""
    return (
        documents.unpivot(key, list(list_cols), "list_name", "_entries")
        .select(key, "list_name", F.explode("_entries").alias(element_col))
        .filter(F.col(element_col).isNotNull())
    )
