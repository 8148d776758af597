"""Exact counts of the groups that two members share, without a full self-join of large groups.

The input is *memberships*: distinct rows of ``group`` and ``member``. Pairs are rows of ``first``,
``second`` and ``shared``.

A *small* group has at most ``large_group_threshold`` members, so its self-join has a bounded cost
per row. Larger groups are handled by :mod:`reelbasket.operators.crowds`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.ratios import (
    Ratio,
    to_exact_ratio,
    meets_min_ratio,
    min_count_for_ratio,
    min_count_for_ratio_col,
)
from reelbasket.operators.crowds import (
    LARGE_GROUP_THRESHOLD,
    LargeGroupMemberships,
    add_large_group_overlap,
    can_reach_min_overlap,
    large_group_candidates,
    find_large_groups,
    pair_columns,
    top_k_candidates,
)
from reelbasket.operators.numbering import top_k_per_key
from reelbasket.operators.partitioning import KeyLayout
from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.staging import StagedFrame, stage, stage_table


def count_small_group_pairs(
    memberships: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Count the small groups that each pair shares, with ``first`` < ``second``."""
    large_groups = find_large_groups(memberships, large_group_threshold)
    return _count_small_group_overlap(
        memberships, memberships, large_groups, _is_ordered_pair()
    )


def pairs_with_large_groups(
    small_group_counts: DataFrame,
    memberships: DataFrame,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Add large-group overlap to the counts from :func:`count_small_group_pairs`.

    Only pairs that share at least ``min_shared`` groups are returned. A pair's count may be split
    across several rows of ``small_group_counts``.
    """
    entries = memberships.withColumn("needed", F.lit(min_shared))
    large_memberships = LargeGroupMemberships(
        entries, find_large_groups(entries, large_group_threshold)
    )
    candidates = large_group_candidates(
        large_memberships.searched, large_memberships.searched, _is_ordered_pair()
    )
    return add_large_group_overlap(
        small_group_counts, candidates, large_memberships, large_memberships, min_shared
    )


def top_partners(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each member's top ``k`` partners by number of shared groups.

    The output columns are ``member``, ``partner``, ``shared`` and ``place``. Ties are broken by
    ascending partner.
    """
    entries = memberships.withColumn("needed", F.lit(min_shared))
    large_groups = find_large_groups(entries, large_group_threshold)
    large_memberships = LargeGroupMemberships(entries, large_groups)
    directed_candidates = top_k_candidates(large_memberships, k, min_shared).filter(
        F.col("first") != F.col("second")
    )
    candidates = directed_candidates.select(
        F.least("first", "second").alias("first"),
        F.greatest("first", "second").alias("second"),
    )
    small_group_counts = _count_small_group_overlap(
        entries, entries, large_groups, _is_ordered_pair()
    )
    pairs = add_large_group_overlap(
        small_group_counts, candidates, large_memberships, large_memberships, min_shared
    )
    both_directions = F.stack(F.lit(2), "first", "second", "second", "first").alias(
        "member", "partner"
    )
    order_by = [F.desc("shared"), F.asc("partner")]
    return top_k_per_key(
        pairs.select(both_directions, "shared"), ["member"], order_by, k
    )


def similar_pairs(
    memberships: DataFrame,
    min_jaccard: Ratio,
    min_groups: int = 1,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the pairs whose group sets have a ``jaccard`` similarity of at least ``min_jaccard``.

    Pairs have ``first`` < ``second``. Members with fewer than ``min_groups`` groups are excluded.
    """
    threshold = to_exact_ratio(min_jaccard)
    # Jaccard >= t requires an overlap of at least t of each set's size and t / (1 + t) of their sum.
    combined_size_ratio = threshold / (1 + threshold)
    degree = F.col("degree")
    min_overlap = F.greatest(
        min_count_for_ratio_col(degree, threshold),
        min_count_for_ratio_col(degree + min_groups, combined_size_ratio),
    )
    members = _eligible_members(memberships, min_groups, min_overlap)
    member_layout = KeyLayout.of(memberships, "member")
    group_layout = member_layout.on("group")
    # Stage the rows clustered by group, so each task sees few groups when counting their members.
    staged = stage_table(
        group_layout.deal(member_layout.look_up(memberships, members))
    ).frame
    large_groups = find_large_groups(staged, large_group_threshold)
    entries = group_layout.deal(staged)
    large_memberships = LargeGroupMemberships(entries, large_groups)
    pairs = add_large_group_overlap(
        _count_small_group_overlap(
            entries,
            entries,
            large_groups,
            _is_ordered_pair() & can_reach_min_overlap("degree"),
        ),
        large_group_candidates(
            large_memberships.searched, large_memberships.searched, _is_ordered_pair()
        ),
        large_memberships,
        large_memberships,
        min_count_for_ratio(2 * min_groups, combined_size_ratio),
    )
    union_size = F.col("first_degree") + F.col("second_degree") - F.col("shared")
    return (
        _with_degrees(pairs, members, members)
        .filter(meets_min_ratio(F.col("shared"), union_size, threshold))
        .select(
            "first", "second", "shared", (F.col("shared") / union_size).alias("jaccard")
        )
    )


def implied_partners(
    left: DataFrame,
    right: DataFrame,
    min_shared: int,
    min_confidence: Ratio,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return pairs where the right member is in at least ``min_confidence`` of the left's groups.

    Self-pairs are excluded. ``first_degree`` and ``second_degree`` are the members' group counts in
    ``left`` and ``right`` respectively.
    """
    spark = left.sparkSession
    min_overlap = F.greatest(
        F.lit(min_shared), min_count_for_ratio_col(F.col("degree"), min_confidence)
    )
    left_members, right_members, large_groups = run_in_parallel(
        spark,
        lambda: _eligible_members(left, min_shared, min_overlap),
        lambda: _eligible_members(right, min_shared, F.lit(min_shared)),
        lambda: find_large_groups(left.unionByName(right), large_group_threshold),
    )
    left_entries = left.join(left_members.lookup, "member")
    right_entries = right.join(right_members.lookup, "member")
    left_large_memberships, right_large_memberships = run_in_parallel(
        spark,
        lambda: LargeGroupMemberships(left_entries, large_groups),
        lambda: LargeGroupMemberships(right_entries, large_groups),
    )
    pairs = add_large_group_overlap(
        _count_small_group_overlap(
            left_entries,
            right_entries,
            large_groups,
            _is_distinct_pair() & can_reach_min_overlap("degree"),
        ),
        large_group_candidates(
            left_large_memberships.searched,
            right_large_memberships.searched,
            _is_distinct_pair(),
        ),
        left_large_memberships,
        right_large_memberships,
        min_shared,
    )
    return _with_degrees(pairs, left_members, right_members).filter(
        meets_min_ratio(F.col("shared"), F.col("first_degree"), min_confidence)
    )


def _is_ordered_pair() -> Column:
    return F.col("a.member") < F.col("b.member")


def _is_distinct_pair() -> Column:
    return F.col("a.member") != F.col("b.member")


def _eligible_members(
    memberships: DataFrame, min_degree: int, min_overlap: Column
) -> StagedFrame:
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    return stage(
        degrees.filter(F.col("degree") >= min_degree).withColumn("needed", min_overlap)
    )


def _with_degrees(
    pairs: DataFrame, left_members: StagedFrame, right_members: StagedFrame
) -> DataFrame:
    for side, members in (("first", left_members), ("second", right_members)):
        degrees = members.lookup.select("member", "degree").toDF(side, f"{side}_degree")
        pairs = pairs.join(degrees, side)
    return pairs


def _count_small_group_overlap(
    left: DataFrame, right: DataFrame, large_groups: StagedFrame, pair_filter: Column
) -> DataFrame:
    """Count shared small groups for pairs whose memberships ``a`` and ``b`` pass ``pair_filter``."""
    a, b = (
        side.join(large_groups.lookup, "group", "left_anti") for side in (left, right)
    )
    joined = a.alias("a").join(b.alias("b").hint("merge"), "group").filter(pair_filter)
    return joined.groupBy(*pair_columns()).agg(F.count("*").alias("shared"))
