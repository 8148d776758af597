"""Exact frequent-itemset mining with joins and aggregations.

The input is *weighted baskets*: ``items`` (a sorted array without duplicates) and ``weight``.

Short baskets are mined in one shuffle by counting all their subsets. If that would produce too many
rows, the frequent items are first encoded as integers in frequency order. Dense baskets, which hold
a large share of the frequent items, are then mined level by level using bitmaps.

Sparse baskets use pattern growth (Han, Pei and Yin, SIGMOD 2000): split the baskets into one branch
per extended prefix, find the items that are frequent after each prefix, prune the branches to those
items, and merge duplicate branches. Unlike MLlib's FP-Growth, this supports weights, mines many
segments at once, and never holds an item's conditional tree in the memory of a single task.

Expanding a long basket into all its suffixes would be quadratic. Instead, its frequent pairs are
found first by prefix filtering, and each branch keeps only items from the pairs its item starts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbasket.functions.arrays import (
    collect_sorted_set,
    subset_from_mask,
    subset_masks,
)
from reelbasket.functions.ratios import Ratio, meets_min_ratio
from reelbasket.operators.bitmaps import BasketBitmaps
from reelbasket.operators.frames import union_all
from reelbasket.operators.item_codes import ItemCodes
from reelbasket.runtime.staging import StagedFrame, stage

# Subsets are enumerated when no basket exceeds this length and the subset count is either small or
# a modest multiple of the item count. These thresholds only affect performance, not results.
_LONGEST_ENUMERATED = 16
_SMALL_SUBSET_COUNT = 250_000
_SUBSETS_PER_ITEM = 8
# Baskets above this length are split by their frequent pairs, unless their total pair count is low.
_LONGEST_SPLIT_WHOLE = 64
_FEW_PAIRS = 250_000
# Bitmaps pay off when the average basket holds at least 1/N of the frequent items; this is N.
_SPARSEST_BITMAPS = 32


@dataclass(frozen=True)
class FrequentItemsets:
    """Frequent itemsets (``by``, ``itemset``, ``freq``, ``n_baskets``) and their source baskets."""

    sets: StagedFrame
    baskets: StagedFrame
    by: tuple[str, ...]

    @property
    def n_baskets(self) -> int:
        return self.baskets.metrics["total_weight"] or 0

    @property
    def n_entries(self) -> int:
        """The total number of items across all baskets, including duplicate baskets."""
        return self.baskets.metrics["weighted_items"] or 0

    def with_support(self) -> DataFrame:
        support = (F.col("freq") / F.col("n_baskets")).alias("support")
        return self.sets.frame.select(*self.by, "itemset", "freq", support)


def frequent_itemsets(
    weighted_baskets: DataFrame,
    min_support: Ratio,
    min_freq: int = 1,
    by: Sequence[str] = (),
) -> FrequentItemsets:
    """Find all itemsets that occur in at least ``min_freq`` baskets and meet ``min_support``.

    If ``by`` is given, each combination of those non-null columns is mined separately.
    """
    freq = F.col("freq")
    is_frequent = (freq >= max(min_freq, 1)) & meets_min_ratio(
        freq, F.col("n_baskets"), min_support
    )
    baskets = _stage_branches(weighted_baskets)
    baskets_with_totals = _with_totals(baskets, by)
    segment = [*by, "n_baskets"]
    if _can_enumerate(baskets):
        itemsets = _count_subsets(
            _with_empty_prefix(baskets_with_totals), segment
        ).filter(is_frequent)
    else:
        itemsets = _mine_encoded(baskets_with_totals, segment, is_frequent)
    size = F.size("itemset")
    staged_itemsets = stage(
        itemsets, n_subsets=F.sum(F.pow(F.lit(2), size)), longest=F.max(size)
    )
    return FrequentItemsets(staged_itemsets, baskets, tuple(by))


def _mine_encoded(
    baskets: DataFrame, segment: list[str], is_frequent: Column
) -> DataFrame:
    """Mine every ``itemset`` whose ``freq`` satisfies ``is_frequent``, using integer item codes."""
    basket_items = baskets.select(*segment, "weight", F.explode("items").alias("item"))
    counts = basket_items.groupBy(*segment, "item").agg(F.sum("weight").alias("freq"))
    codes = ItemCodes(counts.filter(is_frequent), segment)
    encoded = _stage_branches(_with_empty_prefix(codes.merged_baskets(baskets)))
    if _can_enumerate(encoded):
        multi_item_sets = _count_subsets(encoded.frame, segment).filter(
            is_frequent & (F.size("itemset") > 1)
        )
    elif _is_dense(encoded, codes.width):
        multi_item_sets = BasketBitmaps(encoded, segment).larger_sets(
            codes.table.frame, is_frequent
        )
    else:
        multi_item_sets = _grow(encoded, segment, is_frequent)
    singletons = codes.table.frame.select(
        *segment, F.array("item").alias("itemset"), "freq"
    )
    return singletons.unionByName(codes.decode(multi_item_sets, "itemset"))


def _is_dense(baskets: StagedFrame, width: int) -> bool:
    """Return whether bitmaps would be dense enough and code pairs do not exceed in-basket pairs."""
    mean_length = baskets.metrics["n_items"] / baskets.rows
    return width <= mean_length * min(_SPARSEST_BITMAPS, math.sqrt(baskets.rows))


def _grow(
    pruned_baskets: StagedFrame, segment: list[str], is_frequent: Column
) -> DataFrame:
    """Mine frequent multi-item sets by pattern growth, from baskets of frequent items only."""
    scope, results = [*segment, "prefix"], []
    while not _can_enumerate(
        branches := _stage_branches(
            _split_branches(pruned_baskets, segment, is_frequent)
        )
    ):
        item = F.explode("items").alias("item")
        branch_items = branches.frame.select(*scope, "_branch", "weight", item)
        counts = branch_items.groupBy(*scope, "item").agg(F.sum("weight").alias("freq"))
        extensions = stage(counts.filter(is_frequent))
        extended_itemset = F.array_append("prefix", F.col("item")).alias("itemset")
        results.append(extensions.frame.select(*segment, extended_itemset, "freq"))
        pruned_baskets = _stage_branches(
            branch_items.join(extensions.lookup, [*scope, "item"], "left_semi")
            .groupBy(*scope, "_branch", "weight")
            .agg(collect_sorted_set("item").alias("items"))
            .groupBy(*scope, "items")
            .agg(F.sum("weight").alias("weight"))
        )
    return union_all(
        [*results, _count_subsets(branches.frame, segment).filter(is_frequent)]
    )


def _with_empty_prefix(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("prefix", F.slice("items", 1, 0))


def _is_long_basket() -> Column:
    return F.size("items") > _LONGEST_SPLIT_WHOLE


def _stage_branches(branches: DataFrame) -> StagedFrame:
    size, weight = F.size("items"), F.col("weight")
    return stage(
        branches.withColumn("_branch", F.monotonically_increasing_id()),
        total_weight=F.sum(weight),
        long_pairs=F.zeroifnull(F.sum(F.when(_is_long_basket(), F.pow(size, 2) / 2))),
        weighted_items=F.sum(weight * size),
        n_items=F.sum(size),
        n_subsets=F.sum(F.pow(F.lit(2), size)),
        longest=F.max(size),
    )


def _can_enumerate(branches: StagedFrame) -> bool:
    if branches.rows == 0:
        return True
    metrics = branches.metrics
    max_subsets = max(_SMALL_SUBSET_COUNT, _SUBSETS_PER_ITEM * metrics["n_items"])
    return (
        metrics["longest"] <= _LONGEST_ENUMERATED
        and metrics["n_subsets"] <= max_subsets
    )


def _with_totals(baskets: StagedFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        total = F.lit(baskets.metrics["total_weight"]).cast("long")
        return baskets.frame.withColumn("n_baskets", total)
    totals = baskets.frame.groupBy(*by).agg(F.sum("weight").alias("n_baskets"))
    return baskets.frame.join(baskets.derived_lookup(totals), list(by))


def _split_branches(
    baskets: StagedFrame, segment: list[str], is_frequent: Column
) -> DataFrame:
    """Create one branch per frequent prefix extension, with the frequent items that follow it."""
    scope = [*segment, "prefix"]
    if baskets.metrics["long_pairs"] <= _FEW_PAIRS:
        suffixes = _suffixes(baskets.frame, scope)
    else:
        suffixes = _suffixes(baskets.frame.filter(~_is_long_basket()), scope)
        suffixes = suffixes.unionByName(
            _prune_long_suffixes(
                baskets.frame.filter(_is_long_basket()), suffixes, scope, is_frequent
            )
        )
    extended_prefix = F.array_append("prefix", F.col("item")).alias("prefix")
    return suffixes.groupBy(*segment, extended_prefix, "items").agg(
        F.sum("weight").alias("weight")
    )


def _suffixes(baskets: DataFrame, scope: list[str]) -> DataFrame:
    """Explode each basket into one row per ``item`` except the last, with the ``items`` after it."""
    suffix_length = F.size("items") - F.col("position") - 1
    suffix = F.slice("items", F.col("position") + 2, suffix_length).alias("items")
    exploded = baskets.select("*", F.posexplode("items").alias("position", "item"))
    return exploded.filter(suffix_length > 0).select(*scope, "item", suffix, "weight")


def _prune_long_suffixes(
    long: DataFrame, short_suffixes: DataFrame, scope: list[str], is_frequent: Column
) -> DataFrame:
    """Return long-basket suffixes, pruned to items that form a frequent pair with their ``item``.

    ``short_suffixes`` holds the suffixes of all other baskets. A frequent pair occurs either there
    or in a long basket where both items are frequent counting only baskets at least that long.
    Only these candidate pairs are looked up in the long baskets, joining on the rarer item first.
    """
    item_key = [*scope, "item"]
    pair_key = [*scope, "item", "partner"]
    basket_items = stage(
        long.select(
            *scope,
            "_branch",
            "weight",
            F.size("items").alias("size"),
            F.explode("items").alias("item"),
        )
    )
    running_weight = F.sum(F.sum("weight")).over(
        Window.partitionBy(item_key).orderBy(F.desc("size"))
    )
    cumulative_freqs = stage(
        basket_items.frame.groupBy(*item_key, "size").agg(running_weight.alias("freq"))
    )
    filtered_baskets = (
        basket_items.frame.join(
            cumulative_freqs.lookup.filter(is_frequent),
            [*item_key, "size"],
            "left_semi",
        )
        .groupBy(*scope, "_branch")
        .agg(collect_sorted_set("item").alias("items"), F.lit(0).alias("weight"))
    )
    long_basket_freqs = cumulative_freqs.derived_lookup(
        cumulative_freqs.frame.groupBy(item_key).agg(F.max("freq"))
    )
    candidates = stage(
        short_suffixes.unionByName(_suffixes(filtered_baskets, scope))
        .join(long_basket_freqs.toDF(*item_key, "n_item"), item_key)
        .withColumn("partner", F.explode("items"))
        .join(
            long_basket_freqs.toDF(*scope, "partner", "n_partner"), [*scope, "partner"]
        )
        .groupBy(*pair_key, "n_item", "n_partner")
        .agg(F.sum("weight").alias("n_short"))
        .withColumn("freq", F.col("n_short") + F.least("n_item", "n_partner"))
        .filter(is_frequent)
    )
    item_is_rarer = F.col("n_item") <= F.col("n_partner")
    oriented_pairs = candidates.frame.withColumns(
        {
            "rarer": F.when(item_is_rarer, F.col("item")).otherwise(F.col("partner")),
            "other": F.when(item_is_rarer, F.col("partner")).otherwise(F.col("item")),
        }
    )
    basket_lookups = {
        side: basket_items.lookup.withColumnRenamed("item", side)
        for side in ("rarer", "other")
    }
    matches = stage(
        oriented_pairs.join(basket_lookups["rarer"], [*scope, "rarer"])
        .join(basket_lookups["other"], [*scope, "_branch", "other"], "left_semi")
        .select(*pair_key, "n_short", "_branch", "weight")
    )
    pair_freqs = matches.frame.groupBy(pair_key).agg(
        (F.max("n_short") + F.sum("weight")).alias("freq")
    )
    return (
        matches.frame.join(
            matches.derived_lookup(pair_freqs.filter(is_frequent)),
            pair_key,
            "left_semi",
        )
        .groupBy(*item_key, "_branch", "weight")
        .agg(collect_sorted_set("partner").alias("items"))
        .drop("_branch")
    )


def _count_subsets(branches: DataFrame, segment: list[str]) -> DataFrame:
    items = F.col("items")
    itemset = F.concat("prefix", subset_from_mask(items, F.col("mask")))
    return (
        branches.withColumn("mask", F.explode(subset_masks(items)))
        .groupBy(*segment, itemset.alias("itemset"))
        .agg(F.sum("weight").alias("freq"))
    )
