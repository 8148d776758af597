"""Bitmap-based support counting and level-wise frequent itemset mining.

Baskets are grouped into blocks of 256. Each block is one row holding, for every item code, a bitmap
of the baskets that contain the item. A candidate's count in a block is the popcount of the AND of
its item bitmaps (Burdick, Calimlim and Gehrke, ICDE 2001). Blocks are not reshuffled between
levels; only candidates and their partial counts are sent over the network.

A weighted basket takes one position per set bit of its weight, in blocks of that bit ``plane``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import leave_one_out_subsets
from reelbasket.operators.frames import repartition_for_fanout, union_all
from reelbasket.runtime.staging import StagedFrame, stage, stage_table

_WORDS_PER_ITEM = 4
_BASKETS_PER_BLOCK = 64 * _WORDS_PER_ITEM
# Each task emits a partial count per candidate, so it should aggregate several blocks.
_MIN_BLOCKS_PER_TASK = 16
# Candidates are broadcast in batches of about this many codes, one batch per pass.
_CODES_PER_PASS = 1 << 20


class BasketBitmaps:
    """Bitmap index over staged baskets with segment columns, ``weight`` and sorted codes ``items``."""

    def __init__(self, baskets: StagedFrame, segment: Sequence[str] = ()) -> None:
        self._segment = list(segment)
        block_key = [*segment, "plane", "block"]
        bit_positions = F.sequence(F.lit(0), F.length(F.bin("weight")) - 1)
        planes = F.filter(bit_positions, lambda plane: F.getbit("weight", plane) == 1)
        n_tasks = min(
            baskets.rows // (_MIN_BLOCKS_PER_TASK * _BASKETS_PER_BLOCK) + 1,
            int(baskets.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        # Sort so that a retried task assigns the same positions.
        indexed_baskets = (
            baskets.frame.select(*segment, "items", F.explode(planes).alias("plane"))
            .sortWithinPartitions(*segment, "plane", "items")
            .withColumn("place", F.monotonically_increasing_id())
            .withColumn("block", F.expr(f"place DIV {_BASKETS_PER_BLOCK}"))
            .repartition(n_tasks, *block_key)
        )
        slot = F.expr(
            f"code * {_WORDS_PER_ITEM} + int(place DIV 64 % {_WORDS_PER_ITEM})"
        )
        words = (
            indexed_baskets.withColumn("code", F.explode("items"))
            .groupBy(*block_key, "code", slot.alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("word"))
            .groupBy(block_key)
            .agg(
                F.collect_set("code").alias("present"),
                F.sort_array(F.collect_list(F.struct("slot", "word"))).alias("words"),
            )
        )
        self._blocks = stage(
            words.select(*segment, "plane", "present", _to_dense_bitmap("words"))
        ).frame

    def count(self, candidates: DataFrame, codes_col: str) -> DataFrame:
        """Add ``freq``, the support count of the itemset in ``codes_col``, to distinct candidates.

        Candidates that occur in no basket are dropped.
        """
        size = F.size(codes_col)
        staged = stage(
            candidates, n_codes=F.zeroifnull(F.sum(size)), longest=F.max(size)
        )
        # Pad shorter candidates with their first item, which does not affect the intersection.
        offsets = {
            f"_start{i}": F.coalesce(F.get(codes_col, i), F.get(codes_col, 0))
            * _WORDS_PER_ITEM
            for i in range(staged.metrics["longest"] or 1)
        }
        popcount = sum(
            F.bit_count(
                F.expr(
                    " & ".join(f"get(bits, {offset} + {word})" for offset in offsets)
                )
            )
            for word in range(_WORDS_PER_ITEM)
        )
        freq = F.sum(
            F.call_function("shiftleft", popcount.cast("long"), F.col("plane"))
        )
        keyed_candidates = staged.frame.withColumns(
            {"_rarest": F.get(codes_col, 0), **offsets}
        )
        blocks = self._blocks.withColumn("_rarest", F.explode("present"))
        n_passes = math.ceil(staged.metrics["n_codes"] / _CODES_PER_PASS) or 1

        def count_batch(batch_id: int) -> DataFrame:
            batch = keyed_candidates.filter(
                F.pmod(F.xxhash64(*self._segment, codes_col), n_passes) == batch_id
            )
            joined = blocks.join(F.broadcast(batch), [*self._segment, "_rarest"])
            return (
                joined.groupBy(candidates.columns)
                .agg(freq.alias("freq"))
                .filter("freq > 0")
            )

        if n_passes == 1:
            return count_batch(0)
        # Run the passes sequentially so that executors hold one batch at a time.
        return union_all(
            stage_table(count_batch(batch_id)).frame for batch_id in range(n_passes)
        )

    def larger_sets(self, frequent_codes: DataFrame, is_frequent: Column) -> DataFrame:
        """Return each ``itemset`` of two or more of the codes whose ``freq`` meets ``is_frequent``."""
        level = stage(
            frequent_codes.select(*self._segment, F.array("code").alias("itemset"))
        )
        levels = []
        # A candidate of size k + 1 requires at least k + 1 frequent itemsets of size k.
        while not levels or level.rows > len(levels) + 1:
            counts = self.count(next_level_candidates(level, self._segment), "itemset")
            level = stage_table(counts.filter(is_frequent))
            levels.append(level.frame)
        return union_all(levels)


def next_level_candidates(
    frequent: StagedFrame, segment: Sequence[str] = ()
) -> DataFrame:
    """Generate Apriori candidates: self-join on the prefix and prune any with an infrequent subset."""

    def split_prefix(itemsets: DataFrame, last_item_col: str) -> DataFrame:
        prefix = F.slice("itemset", 1, F.size("itemset") - 1)
        return itemsets.select(
            *segment,
            prefix.alias("stem"),
            F.element_at("itemset", -1).alias(last_item_col),
        )

    lower = split_prefix(frequent.frame, "lower")
    prefix_counts = lower.groupBy(*segment, "stem").count()
    n_candidates = prefix_counts.agg(F.sum(F.pow("count", 2) / 2)).first()[0]
    candidates = (
        repartition_for_fanout(lower, n_candidates, "stem", "lower")
        .join(split_prefix(frequent.lookup, "upper"), [*segment, "stem"])
        .filter(F.col("lower") < F.col("upper"))
        .select(
            *segment, F.concat("stem", F.array("lower", "upper")).alias("candidate")
        )
    )
    return (
        candidates.withColumn(
            "itemset", F.explode(leave_one_out_subsets(F.col("candidate")))
        )
        .join(frequent.lookup, [*segment, "itemset"], "left_semi")
        .groupBy(*segment, "candidate")
        .count()
        .filter(F.col("count") == F.size("candidate"))
        .select(*segment, F.col("candidate").alias("itemset"))
    )


def _to_dense_bitmap(words_col: str) -> Column:
    """Expand sparse (slot, word) entries into a dense ``bits`` array, zero-padding the last item."""

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0).cast("long"), count)

    def fill_gap(entry: Column, index: Column) -> Column:
        previous_slot = F.coalesce(F.get(words_col, index - 1)["slot"], F.lit(-1))
        return F.concat(
            zeros(entry["slot"] - previous_slot - 1), F.array(entry["word"])
        )

    dense_words = F.flatten(F.transform(words_col, fill_gap))
    return F.concat(dense_words, zeros(F.lit(_WORDS_PER_ITEM - 1))).alias("bits")
