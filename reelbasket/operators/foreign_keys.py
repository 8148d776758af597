"""Foreign-key lookups that tolerate key skew in the child table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.conditions import any_true
from reelbasket.operators.partitioning import partition_by_key
from reelbasket.runtime.staging import StagedFrame, stage, stage_packed

# Estimated child rows per parent, used to size partitions before the row count is known.
_CHILDREN_PER_PARENT = 8


def key_set(parent: DataFrame, column: str) -> StagedFrame:
    """Stage the distinct non-null keys of a parent table."""
    return stage(parent.select(column).dropna().distinct())


def partition_by_parent(
    children: DataFrame, parents: Mapping[str, StagedFrame], column: str
) -> DataFrame:
    """Repartition child rows by the foreign key ``column`` if there are many parents.

    This layout compresses better, and later steps that group by the parent shuffle about one row
    per parent instead of one per child.
    """
    n_parents = parents[column].rows if column in parents else 0
    return partition_by_key(children, n_parents * _CHILDREN_PER_PARENT, column)


def missing_keys(children: DataFrame, parent_keys: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` that are missing from the parent."""
    # Spark would push an anti join below the aggregate, shuffling every child row.
    child_keys = children.select(column).dropna().distinct()
    joined = child_keys.join(
        parent_keys.withColumn("_listed", F.lit(True)), column, "left"
    )
    return joined.filter(F.isnull("_listed")).select(column)


def is_orphan(column: str) -> Column:
    """Return the flag that :func:`mark_orphans` sets for ``column``."""
    return F.col(f"{column}_is_orphan")


def mark_orphans(children: DataFrame, parents: Mapping[str, StagedFrame]) -> DataFrame:
    """For each foreign key, flag the rows whose non-null key is not in the parent's :func:`key_set`.

    A parent too large to broadcast is compared with the distinct child keys instead. That avoids
    skew and usually leaves few enough missing keys to broadcast, so the child rows are not
    shuffled either way.
    """
    flagged = children
    for column, keys in parents.items():
        if keys.is_small:
            lookup = keys.lookup
            orphan_flag = F.col("_listed").isNull() & F.col(column).isNotNull()
        else:
            missing = stage(missing_keys(children, keys.lookup, column))
            lookup = missing.lookup
            orphan_flag = F.col("_listed").isNotNull()
        flagged = flagged.join(
            lookup.withColumn("_listed", F.lit(True)), column, "left"
        ).select(*flagged.columns, orphan_flag.alias(f"{column}_is_orphan"))
    return flagged


def stage_for_lookups(
    children: DataFrame, parents: Mapping[str, StagedFrame]
) -> DataFrame:
    """Stage expensive ``children`` in columnar form if :func:`mark_orphans` needs an extra key scan."""
    if all(keys.is_small for keys in parents.values()):
        return children
    return stage_packed(children).frame


def drop_orphans(children: DataFrame, parents: Mapping[str, StagedFrame]) -> DataFrame:
    """Drop the rows that reference a missing parent."""
    has_missing_parent = any_true(is_orphan(column) for column in parents)
    return (
        mark_orphans(children, parents)
        .filter(~has_missing_parent)
        .select(*children.columns)
    )
