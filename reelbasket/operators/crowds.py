"""Pairwise overlap counts for groups too large to self-join (``crowds`` in column names).

Candidates are found by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). A member that
requires n shared groups can skip its n - 1 largest large groups during candidate generation,
because a qualifying pair also co-occurs in a smaller group. Each pair's shared large groups are
then counted by lookup. A single huge group thus generates no candidates, but still counts towards
the overlap of every qualifying pair.

Join conditions refer to the two memberships of a pair as ``a`` and ``b``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbasket.functions.arrays import (
    collect_sorted_set,
    subset_from_mask,
    subset_masks,
)
from reelbasket.operators.frames import (
    repartition_for_fanout,
    union_with_label,
    union_all,
)
from reelbasket.operators.numbering import top_k_per_key
from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.staging import StagedFrame, stage

LARGE_GROUP_THRESHOLD = 64

# After prefix filtering, large groups are joined in blocks of about this many members.
_BLOCK_SIZE = 128
# Maximum number of large groups per member to collect into an array.
_MAX_LIST_LENGTH = 64
# Maximum number of large groups per member for which all subsets are enumerated.
_LONGEST_ENUMERATED = 8


def find_large_groups(memberships: DataFrame, size_threshold: int) -> StagedFrame:
    """Return each ``group`` with more than ``size_threshold`` members, and its ``group_size``."""
    sizes = memberships.groupBy("group").agg(F.count("*").alias("group_size"))
    return stage(sizes.filter(F.col("group_size") > size_threshold))


class LargeGroupMemberships:
    """Large-group memberships for one side of a pair.

    ``memberships`` has the columns ``group``, ``member`` and ``needed``, its minimum overlap.
    """

    def __init__(self, memberships: DataFrame, large_groups: StagedFrame) -> None:
        self.memberships = stage(memberships.join(large_groups.lookup, "group"))
        self.searched, self.members = run_in_parallel(
            memberships.sparkSession, self._stage_searched, self._stage_members
        )

    def _stage_searched(self) -> DataFrame:
        """Stage the memberships that remain after prefix filtering.

        ``reach`` counts the member's large groups of this size or larger, an upper bound on a
        pair's overlap if this is its smallest shared group. The window runs over distinct sizes,
        of which there are fewer than sqrt(2n) for n rows.
        """
        memberships = self.memberships
        size_window = Window.partitionBy("member").orderBy(F.desc("group_size"))
        overlap_bounds = (
            memberships.frame.groupBy("member", "group_size")
            .count()
            .select(
                "member", "group_size", F.sum("count").over(size_window).alias("reach")
            )
        )
        ranked = memberships.frame.join(
            memberships.derived_lookup(overlap_bounds), ["member", "group_size"]
        )
        return stage(ranked.filter(F.col("reach") >= F.col("needed"))).frame

    def _stage_members(self) -> StagedFrame:
        """Stage each ``member`` with ``n_crowds`` and the ``crowds`` array, null if too long."""
        memberships = self.memberships
        n_groups = F.count("*").alias("n_crowds")
        counts = memberships.frame.groupBy("member").agg(n_groups)
        over_limit = counts.filter(F.col("n_crowds") > _MAX_LIST_LENGTH)
        within_limit = (
            memberships.frame.join(
                memberships.derived_lookup(over_limit), "member", "left_anti"
            )
            .groupBy("member")
            .agg(n_groups, collect_sorted_set("group").alias("crowds"))
        )
        return stage(
            within_limit.unionByName(over_limit, allowMissingColumns=True),
            n_unlisted=F.count_if(F.col("crowds").isNull()),
            most_crowds=F.zeroifnull(F.max("n_crowds")),
        )


def can_reach_min_overlap(bound_col: str) -> Column:
    """Check that each member's overlap upper bound meets the minimum overlap of both members."""
    return F.least(f"a.{bound_col}", f"b.{bound_col}") >= F.greatest(
        "a.needed", "b.needed"
    )


def pair_columns() -> list[Column]:
    return [F.col("a.member").alias("first"), F.col("b.member").alias("second")]


def large_group_candidates(
    left: DataFrame, right: DataFrame, pair_filter: Column
) -> DataFrame:
    """Return candidate pairs that share a group in the prefix-filtered memberships."""
    return (
        _salted_join(left, right)
        .filter(pair_filter & can_reach_min_overlap("reach"))
        .select(*pair_columns())
    )


def _salted_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``group``, salting both sides into blocks with one join key per pair of blocks."""
    counts = [F.count_if(F.col("side") == side).alias(f"n_{side}") for side in "ab"]
    sizes = stage(
        union_with_label({"a": left, "b": right}, "side").groupBy("group").agg(*counts),
        n_meetings=F.sum(F.col("n_a").cast("double") * F.col("n_b")),
    )
    join_key = ["group", "block_a", "block_b"]

    def add_salt(memberships: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            F.ceil(F.col(f"n_{side}") / _BLOCK_SIZE) for side in (this_side, other_side)
        )
        salted = (
            memberships.join(sizes.lookup, "group")
            .filter(n_other_blocks > 0)
            .withColumn(f"block_{this_side}", F.pmod(F.xxhash64("member"), n_blocks))
            .withColumn(
                f"block_{other_side}",
                F.explode(F.sequence(F.lit(0), n_other_blocks - 1)),
            )
        )
        return repartition_for_fanout(
            salted, sizes.metrics["n_meetings"], *join_key
        ).alias(this_side)

    return add_salt(left, "a", "b").join(
        add_salt(right, "b", "a").hint("merge"), join_key
    )


def top_k_candidates(
    large_groups: LargeGroupMemberships, k: int, min_shared: int
) -> DataFrame:
    """Return candidate pairs covering each member's top ``k`` partners that share only large groups.

    Ties go to the smaller id, so among the members of a given set of large groups, only the first
    ``k + 1`` can rank by sharing it. Members with few large groups are paired with just those, for
    each subset of their groups. Members with more are paired with anyone who shares two of their
    large groups, or one if that produces fewer join rows.
    """
    members = large_groups.members.frame
    groups = F.col("crowds")
    is_low_degree = F.col("n_crowds") <= _LONGEST_ENUMERATED
    subsets = (
        members.filter(is_low_degree)
        .withColumn("mask", F.explode(subset_masks(groups)))
        .filter(F.bit_count("mask") >= min_shared)
        .select(subset_from_mask(groups, F.col("mask")).alias("crowds"), "member")
    )

    def get_top_members(df: DataFrame) -> DataFrame:
        return top_k_per_key(df, ["crowds"], ["member"], k + 1).drop("place")

    subset_pairs = subsets.toDF("crowds", "first").join(
        stage(get_top_members(subsets).toDF("crowds", "second")).lookup, "crowds"
    )
    if large_groups.members.metrics["most_crowds"] <= _LONGEST_ENUMERATED:
        return subset_pairs.drop("crowds")

    high_degree = members.filter(~is_low_degree & F.isnotnull(groups))
    over_limit = large_groups.members.derived_lookup(
        members.filter(F.isnull(groups)).select("member")
    )

    def estimate_join_rows(explode_fn: Callable[[DataFrame], DataFrame]) -> float:
        n_pairs = F.count_if(~is_low_degree).cast("double") * F.count("*")
        per_group = explode_fn(members).groupBy("group").agg(n_pairs.alias("n"))
        return per_group.agg(F.zeroifnull(F.sum("n"))).first()[0]

    explode_fn = (
        min(_explode_large_groups, _explode_large_group_pairs, key=estimate_join_rows)
        if min_shared > 1
        else _explode_large_groups
    )
    join_inputs = [
        [explode_fn(get_top_members(high_degree)), explode_fn(members)],
        [
            explode_fn(get_top_members(members.filter(is_low_degree))),
            explode_fn(high_degree),
        ],
        [
            large_groups.searched.join(over_limit, "member", "left_semi"),
            large_groups.searched,
        ],
    ]
    join_key = F.xxhash64("meeting", "group").alias("group")
    left, right = (
        union_with_label(
            {n: side.select("group", "member") for n, side in enumerate(sides)},
            "meeting",
        )
        for sides in zip(*join_inputs)
    )
    high_degree_pairs = _salted_join(
        *(stage(side.select(join_key, "member")).frame for side in (left, right))
    )
    return subset_pairs.drop("crowds").unionByName(
        high_degree_pairs.select(*pair_columns())
    )


def _explode_large_groups(members: DataFrame) -> DataFrame:
    return members.withColumn("group", F.explode("crowds"))


def _explode_large_group_pairs(members: DataFrame) -> DataFrame:
    """Return one row per pair of a member's large groups, hashed into a single ``group`` key."""
    pairs = (
        _explode_large_groups(members)
        .withColumn("other", F.explode("crowds"))
        .filter("group < other")
    )
    return pairs.withColumn("group", F.xxhash64("group", "other"))


def add_large_group_overlap(
    pair_counts: DataFrame,
    candidates: DataFrame,
    left: LargeGroupMemberships,
    right: LargeGroupMemberships,
    min_shared: int,
) -> DataFrame:
    """Add the large-group overlap to ``pair_counts`` and to ``candidates``, which start at 0."""
    pairs = _sum_pair_counts(pair_counts, candidates.withColumn("shared", F.lit(0)))
    for side, large_groups in (("first", left), ("second", right)):
        members = large_groups.members.lookup.toDF(
            side, f"n_{side}_crowds", f"{side}_crowds"
        )
        pairs = pairs.join(members, side, "left")
    array_overlap = F.array_size(F.array_intersect("first_crowds", "second_crowds"))
    pairs = pairs.withColumn("shared", F.col("shared") + F.zeroifnull(array_overlap))
    if left.members.metrics["n_unlisted"] or right.members.metrics["n_unlisted"]:
        pairs = _add_overlap_by_join(
            pairs.drop("first_crowds", "second_crowds"), left, right, min_shared
        )
    return pairs.filter(F.col("shared") >= min_shared).select(
        "first", "second", "shared"
    )


def _add_overlap_by_join(
    pairs: DataFrame,
    left: LargeGroupMemberships,
    right: LargeGroupMemberships,
    min_shared: int,
) -> DataFrame:
    """Count overlap by join when a member exceeds the array limit, expanding the smaller side."""
    n_first = F.zeroifnull("n_first_crowds")
    n_second = F.zeroifnull("n_second_crowds")
    max_uncounted = F.when(
        F.greatest(n_first, n_second) > _MAX_LIST_LENGTH, F.least(n_first, n_second)
    )
    needs_join = F.zeroifnull(max_uncounted) > 0
    candidates = stage(
        pairs.filter(F.col("shared") + F.zeroifnull(max_uncounted) >= min_shared)
    ).frame
    groups_by_side = {
        side: large_groups.memberships.lookup.select(
            F.col("member").alias(side), "group"
        )
        for side, large_groups in (("first", left), ("second", right))
    }

    def find_shared_groups(
        condition: Column, scan_side: str, lookup_side: str
    ) -> DataFrame:
        expanded = candidates.filter(needs_join & condition).join(
            groups_by_side[scan_side], scan_side
        )
        matches = expanded.join(
            groups_by_side[lookup_side], [lookup_side, "group"], "left_semi"
        )
        return matches.withColumn("shared", F.lit(1))

    fully_counted = candidates.filter(~needs_join).select("first", "second", "shared")
    return fully_counted.unionByName(
        _sum_pair_counts(
            candidates.filter(needs_join),
            find_shared_groups(n_first <= n_second, "first", "second"),
            find_shared_groups(n_first > n_second, "second", "first"),
        )
    )


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    combined = union_all(df.select("first", "second", "shared") for df in counts)
    return combined.groupBy("first", "second").agg(F.sum("shared").alias("shared"))
