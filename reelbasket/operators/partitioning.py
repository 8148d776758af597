"""Skew-aware shuffles that keep the number of rows per task stable as tables grow.

Adaptive query execution measures partitions by compressed size and never exceeds the session's
configured partition count. ID columns compress so well that a task can hold millions of rows for
one key before it is considered skewed. This module sizes partitions by row count instead and salts
skewed keys. Partitioning never affects the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.runtime.staging import StagedFrame, stage

ROWS_PER_TASK = 500_000

# Inputs that need at most this many tasks are left to Spark, which may avoid the shuffle entirely.
_SMALL_TASK_COUNT = 4
_MAX_TASKS = 20_000
# Keep salt buckets small, since several may hash to the same task.
_BUCKETS_PER_TASK = 16
_PROBES_PER_BUCKET = 32


def task_count(rows: DataFrame, n_rows: int) -> int | None:
    """Return the task count for ``n_rows``, or None if the input is too small to repartition."""
    required_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    if required_tasks <= _SMALL_TASK_COUNT:
        return None
    return min(
        max(required_tasks, rows.sparkSession.sparkContext.defaultParallelism),
        _MAX_TASKS,
    )


def partition_by_key(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key``, sized for ``n_rows``. Small inputs are left unchanged."""
    n_tasks = task_count(rows, n_rows)
    return rows.repartition(n_tasks, *key) if n_tasks else rows


@dataclass(frozen=True)
class KeyLayout:
    """Balanced partitioning for about ``n_rows`` rows with the ``key`` distribution of ``model``.

    Sampling rescans ``model``, so it should be materialized data rather than an unevaluated join.
    """

    model: DataFrame
    n_rows: int
    key: tuple[str, ...]

    @classmethod
    def of(cls, model: DataFrame, *key: str, n_rows: int | None = None) -> KeyLayout:
        return cls(model, model.count() if n_rows is None else n_rows, key)

    def on(self, *key: str) -> KeyLayout:
        """Return a layout for the same data with a different partition key."""
        return KeyLayout(self.model, self.n_rows, key)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by the key, spreading skewed keys across salt buckets."""
        return self._dealt(rows).drop("_piece")

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, partitioned as in :meth:`deal`. Duplicates get the same salt."""
        return self._dealt(rows).distinct().drop("_piece")

    def aggregate(
        self,
        rows: DataFrame,
        *by: str,
        **aggregations: tuple[Column, Callable[[str], Column]],
    ) -> DataFrame:
        """Group by ``by`` and the key, producing one column for each of ``aggregations``.

        Each aggregation pairs an aggregate expression with the function that merges its partial
        results across salt buckets, such as ``(F.count("*"), F.sum)``.
        """
        group_cols = [*by, *self.key]
        agg_exprs = [expr.alias(name) for name, (expr, _) in aggregations.items()]
        if self._heavy_keys is not None:
            rows = self._dealt(rows).groupBy(*group_cols, "_piece").agg(*agg_exprs)
            agg_exprs = [
                merge(name).alias(name) for name, (_, merge) in aggregations.items()
            ]
        return (
            partition_by_key(rows, self.n_rows, *self.key)
            .groupBy(group_cols)
            .agg(*agg_exprs)
        )

    def join(self, rows: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        For a skewed key, the matching rows of ``right`` are replicated to every salt bucket.
        """
        key = list(self.key)
        if not self._is_large:
            return rows.join(right, key, how)
        if self._heavy_keys is not None:
            all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_pieces") - 1))
            right = self._in_pieces(right, all_salts)
            key = [*key, "_piece"]
        left_df = self._dealt(rows)
        right_df = partition_by_key(right, self.n_rows, *key)
        if how not in ("left_semi", "left_anti"):
            return left_df.join(right_df.hint("merge"), key, how).drop("_piece")
        # Spark would push a semi or anti join below the repartition and shuffle the rows twice.
        right_keys = right_df.select(*key).distinct().withColumn("_listed", F.lit(True))
        predicate = (
            F.isnotnull("_listed") if how == "left_semi" else F.isnull("_listed")
        )
        return (
            left_df.join(right_keys.hint("merge"), key, "left")
            .filter(predicate)
            .drop("_piece", "_listed")
        )

    def look_up(
        self, rows: DataFrame, table: StagedFrame, how: str = "inner"
    ) -> DataFrame:
        """Join as in :meth:`join`, but broadcast a small ``table`` to avoid shuffling ``rows``."""
        if table.is_small or not self._is_large:
            return rows.join(table.lookup, list(self.key), how)
        return self.join(rows, table.frame, how)

    @property
    def _is_large(self) -> bool:
        return task_count(self.model, self.n_rows) is not None

    @cached_property
    def _heavy_keys(self) -> DataFrame | None:
        """Skewed keys and their bucket counts (``_n_pieces``), sampled as in range partitioning.

        There are at most about ``_BUCKETS_PER_TASK`` such keys per task, so they can be broadcast.
        """
        if not self._is_large:
            return None
        fraction = min(1.0, _PROBES_PER_BUCKET * _BUCKETS_PER_TASK / ROWS_PER_TASK)
        n_buckets = (
            F.ceil(F.count("*") / _PROBES_PER_BUCKET).cast("int").alias("_n_pieces")
        )
        sampled_keys = self.model.select(*self.key).sample(fraction=fraction, seed=0)
        skewed_keys = stage(
            sampled_keys.groupBy(*self.key)
            .agg(n_buckets)
            .filter(F.col("_n_pieces") > 1)
        )
        return F.broadcast(skewed_keys.frame) if skewed_keys.rows else None

    def _dealt(self, rows: DataFrame) -> DataFrame:
        if self._heavy_keys is None:
            return partition_by_key(rows, self.n_rows, *self.key)
        salt = F.pmod(F.xxhash64(*rows.columns), F.col("_n_pieces")).cast("int")
        return partition_by_key(
            self._in_pieces(rows, salt), self.n_rows, *self.key, "_piece"
        )

    def _in_pieces(self, rows: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = rows.join(self._heavy_keys, list(self.key), "left").fillna(
            1, "_n_pieces"
        )
        return with_bucket_counts.select(*rows.columns, salt.alias("_piece"))
