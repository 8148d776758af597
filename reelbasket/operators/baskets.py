"""Build and prune baskets for frequent itemset mining.

*Memberships* are distinct (``basket``, ``item``) rows. *Baskets* are (``basket``, ``items``) rows,
where ``items`` is a distinct array in ascending order. Infrequent items are filtered out of the
memberships before any array is built, so a very large basket is never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelbasket.functions.arrays import collect_sorted_set, collect_union
from reelbasket.functions.ratios import Ratio, min_count_for_ratio
from reelbasket.operators.partitioning import KeyLayout
from reelbasket.runtime.staging import StagedFrame, stage, stage_packed

# An association rule needs at least one antecedent item and one consequent item.
MIN_RULE_SIZE = 2

# With at most this many frequent items, any pruned basket is small enough to collect as an array.
_FEW_ITEMS = 1_000


def collect_baskets(memberships_df: DataFrame) -> DataFrame:
    """Aggregate memberships into baskets. Items must come from a bounded vocabulary."""
    return memberships_df.groupBy("basket").agg(
        collect_sorted_set("item").alias("items")
    )


def collapse_duplicate_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets by ``items``, recording the number of occurrences as ``weight``.

    Episodes of a series repeat the same basket, so this reduces the data before it is shuffled.
    """
    return baskets.groupBy(*by, "items").agg(F.count("*").alias("weight"))


def distinct_memberships(entries_df: DataFrame, by: Sequence[str] = ()) -> StagedFrame:
    """Deduplicate and stage memberships. The ``n_entries`` metric is the input row count."""
    counts_df = entries_df.groupBy(*by, "basket", "item").count()
    return stage_packed(counts_df, n_entries=F.zeroifnull(F.sum("count")))


def item_counts(
    memberships_df: DataFrame,
    by: Sequence[str] = (),
    by_basket: KeyLayout | None = None,
) -> DataFrame:
    """Count each item's baskets (``n_baskets``) and multi-item baskets (``n_shared_baskets``).

    If ``by_basket`` is not provided, the key layout is computed by profiling the memberships.
    """
    by_basket = by_basket or KeyLayout.of(memberships_df, "basket")
    singletons_df = by_basket.aggregate(
        memberships_df, *by, size=(F.count("*"), F.sum), item=(F.min("item"), F.min)
    ).filter(F.col("size") == 1)
    deltas_df = memberships_df.select(
        *by, "item", F.lit(1).alias("change")
    ).unionByName(singletons_df.select(*by, "item", F.lit(-1).alias("change")))
    return deltas_df.groupBy(*by, "item").agg(
        F.count_if(F.col("change") > 0).alias("n_baskets"),
        F.sum("change").alias("n_shared_baskets"),
    )


class Pruning:
    """A single pass that drops items in fewer than ``min_count`` baskets, then undersized baskets.

    Takes the output of :func:`distinct_memberships`. If ``count_solo`` is False, single-item
    baskets are excluded before items are counted.
    """

    def __init__(
        self, memberships: StagedFrame, min_count: int, count_solo: bool = True
    ) -> None:
        memberships_df = memberships.frame
        self._by_basket = KeyLayout.of(
            memberships_df, "basket", n_rows=memberships.rows
        )
        if count_solo:
            counts_df = memberships_df.groupBy("item").agg(
                F.count("*").alias("item_count")
            )
        else:
            shared_count = F.col("n_shared_baskets").alias("item_count")
            counts_df = item_counts(memberships_df, by_basket=self._by_basket).select(
                "item", shared_count
            )
        is_frequent = F.col("item_count") >= min_count
        staged_counts = stage(counts_df, n_frequent=F.count_if(is_frequent))
        self._marked = _join_item_counts(memberships, staged_counts, is_frequent)
        self._smallest_counted = 1 if count_solo else MIN_RULE_SIZE
        self.n_entries: int = memberships.metrics["n_entries"]
        self.n_items: int = staged_counts.rows
        self.n_frequent_items: int = staged_counts.metrics["n_frequent"]

    @property
    def frequent_memberships(self) -> DataFrame:
        return self._marked.filter(F.col("item_count").isNotNull())

    @property
    def n_baskets(self) -> int:
        """Number of baskets used to compute the item counts."""
        return self._basket_counts.counted

    @property
    def n_pruned_baskets(self) -> int:
        """Number of baskets remaining after pruning."""
        return self._basket_counts.remaining

    def baskets(self) -> DataFrame:
        """Return the baskets remaining after pruning."""
        return self._gather(F.col("item"))

    def baskets_to_mine(self, min_support: Ratio) -> DataFrame:
        """Return the remaining baskets; with many items, drop those below ``min_support``.

        Dropping them does not change the frequent itemsets. It bounds array length by the entries
        per remaining basket divided by ``min_support``, regardless of data size.
        """
        if self.n_frequent_items <= _FEW_ITEMS:
            return self.baskets()
        min_count = min_count_for_ratio(self.n_pruned_baskets, min_support)
        return self._gather(F.when(F.col("item_count") >= min_count, F.col("item")))

    def n_remaining_items(self, baskets_df: DataFrame) -> int:
        """Count the distinct items in the remaining baskets, i.e. their one-hot encoding width.

        ``baskets_df`` is the deduplicated output of :meth:`baskets_to_mine`. It is cheaper to scan,
        so it is used when no support filter was applied.
        """
        if self.n_frequent_items <= _FEW_ITEMS:
            return baskets_df.select(F.explode("items")).distinct().count()
        counts_df = item_counts(self.frequent_memberships, by_basket=self._by_basket)
        return counts_df.filter(F.col("n_shared_baskets") > 0).count()

    def _gather(self, item_expr: Column) -> DataFrame:
        baskets_df = self._by_basket.aggregate(
            self.frequent_memberships.withColumn("listed", item_expr),
            size=(F.count("*"), F.sum),
            items=(collect_sorted_set("listed"), collect_union),
        )
        return baskets_df.filter(F.col("size") >= MIN_RULE_SIZE).drop("size")

    @cached_property
    def _basket_counts(self) -> Row:
        sizes_df = self._by_basket.aggregate(
            self._marked.withColumn("is_frequent", F.isnotnull("item_count")),
            before=(F.count("*"), F.sum),
            after=(F.count_if("is_frequent"), F.sum),
        )
        return sizes_df.agg(
            F.count_if(F.col("before") >= self._smallest_counted).alias("counted"),
            F.count_if(F.col("after") >= MIN_RULE_SIZE).alias("remaining"),
        ).first()


def _join_item_counts(
    memberships: StagedFrame, counts: StagedFrame, condition: Column
) -> DataFrame:
    """Left-join memberships on ``item`` to the rows of ``counts`` that satisfy ``condition``."""
    memberships_df = memberships.frame
    items_df = counts.frame.filter(condition)
    if counts.is_small:
        return memberships_df.join(F.broadcast(items_df), "item", "left")
    by_item = KeyLayout.of(memberships_df, "item", n_rows=memberships.rows)
    return by_item.look_up(memberships_df, stage(items_df), "left")


def prune_until_stable(memberships: StagedFrame, min_count: int) -> DataFrame:
    """Repeat :class:`Pruning` until convergence and return the remaining baskets.

    Duplicate baskets are pruned identically, so passes after the first use only distinct baskets.
    """
    baskets_df = stage(Pruning(memberships, min_count).baskets()).frame
    n_entries = F.sum(F.size("items"))
    distinct_baskets = stage(
        collapse_duplicate_baskets(baskets_df).withColumn(
            "shape", F.monotonically_increasing_id()
        ),
        n_entries=n_entries,
    )
    remaining, prev_n_entries = distinct_baskets, None
    while remaining.metrics["n_entries"] not in (None, prev_n_entries):
        prev_n_entries = remaining.metrics["n_entries"]
        remaining = stage(_drop_rare_items(remaining, min_count), n_entries=n_entries)
    mapping_df = distinct_baskets.frame.select("shape", "items").join(
        remaining.lookup.select("shape", F.col("items").alias("surviving")), "shape"
    )
    return baskets_df.join(stage(mapping_df).lookup, "items").select(
        "basket", F.col("surviving").alias("items")
    )


def _drop_rare_items(distinct_baskets: StagedFrame, min_count: int) -> DataFrame:
    entries_df = distinct_baskets.frame.select(
        "shape", "weight", F.explode("items").alias("item")
    )
    counts_df = entries_df.groupBy("item").agg(F.sum("weight").alias("item_count"))
    rare_items_df = counts_df.filter(F.col("item_count") < min_count).select("item")
    return (
        entries_df.join(
            distinct_baskets.derived_lookup(rare_items_df), "item", "left_anti"
        )
        .groupBy("shape", "weight")
        .agg(collect_sorted_set("item").alias("items"))
        .filter(F.size("items") >= MIN_RULE_SIZE)
    )
