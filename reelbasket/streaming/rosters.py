"""Track group membership incrementally, using bounded streaming state keyed by group.

Each group's state consists of two built-in Spark sketches, both exact up to their capacity. A top-k
sketch (``roster``) holds the members and their row counts. A theta sketch counts distinct members
to detect oversized groups (see :mod:`reelbasket.operators.crowds`). A group becomes oversized
before its top-k sketch fills up, and that sketch is then ignored, so all results are exact.

A micro-batch only accesses the state of its own groups, regardless of the stream's age. Partial
aggregation runs before the shuffle, so a hot key costs no more than any other oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.operators.frames import union_all
from reelbasket.runtime.staging import StagedFrame

KNOWN = "known"
NEW = "new"
UNLISTED = "unlisted"
CROWD = "crowd"

_MIN_THETA_BITS = 4


def aggregate_group_members(memberships: DataFrame, max_group_size: int) -> DataFrame:
    """Union a ``group``/``member`` stream with the member counts of each batch's updated groups.

    The stream must run in update mode. Rows with a null group or member are dropped.
    """
    valid_df = memberships.select("group", "member").dropna()
    capacity = max_group_size + 1
    theta_sketch = F.theta_sketch_agg(
        "member", max(capacity.bit_length(), _MIN_THETA_BITS)
    )
    state_df = valid_df.groupBy("group").agg(
        F.expr(f"approx_top_k(member, {capacity}, {capacity})").alias("roster"),
        F.theta_sketch_estimate(theta_sketch).alias("n_members"),
    )
    is_within_limit = F.greatest(F.array_size("roster"), "n_members") <= max_group_size
    member_counts = F.inline_outer(F.when(is_within_limit, F.col("roster"))).alias(
        "member", "n_so_far"
    )
    return union_all(
        [
            valid_df.withColumn("n_arrived", F.lit(1)),
            state_df.select("group", member_counts),
        ],
        fill_missing=True,
    )


def classify_memberships(batch: StagedFrame) -> DataFrame:
    """Assign a ``kind`` to each membership in a batch from :func:`aggregate_group_members`.

    Groups within the size limit yield one row per member: ``NEW`` if all of the member's rows
    arrived in this batch, otherwise ``KNOWN``. An oversized group yields one ``CROWD`` row with a
    null member. Its incoming rows are labelled ``UNLISTED`` and are not deduplicated.
    """
    is_oversized_marker = F.isnull("member")
    oversized_groups = batch.derived_lookup(
        batch.frame.filter(is_oversized_marker).select("group")
    )
    oversized_df = batch.frame.join(oversized_groups, "group", "left_semi").select(
        "group",
        "member",
        F.when(is_oversized_marker, CROWD).otherwise(UNLISTED).alias("kind"),
    )
    regular_df = (
        batch.frame.join(oversized_groups, "group", "left_anti")
        .groupBy("group", "member")
        .agg(
            F.when(F.sum("n_so_far") == F.sum("n_arrived"), NEW)
            .otherwise(KNOWN)
            .alias("kind")
        )
    )
    return regular_df.unionByName(oversized_df)


def compute_pair_deltas(classified_df: DataFrame) -> DataFrame:
    """Return a batch's ``shared`` count increments per pair ``first`` < ``second``, excluding oversized groups."""
    kind = F.col("kind")
    new_members = classified_df.filter(kind == NEW).select(
        "group", F.col("member").alias("newcomer")
    )
    candidate_pairs = new_members.join(
        classified_df.filter(kind.isin(KNOWN, NEW)).hint("merge"), "group"
    )
    unique_pairs = candidate_pairs.filter(
        (kind == KNOWN) | (F.col("member") < F.col("newcomer"))
    )
    first = F.least("member", "newcomer")
    second = F.greatest("member", "newcomer")
    grouped_pairs = unique_pairs.groupBy(first.alias("first"), second.alias("second"))
    return grouped_pairs.agg(F.count("*").alias("shared"))
