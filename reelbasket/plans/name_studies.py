"""Analyses of the person names used in team mining, and of how pruning affects them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.operators.baskets import (
    Pruning,
    distinct_memberships,
    item_counts,
    prune_until_stable,
)
from reelbasket.operators.frames import literal_frame, union_with_label
from reelbasket.operators.partitioning import KeyLayout
from reelbasket.operators.rules import association_rules
from reelbasket.plans.features import publish_vocabulary
from reelbasket.plans.mining import (
    PROLIFIC_TEAM_THRESHOLDS,
    Thresholds,
    mine_pruned,
    team_itemsets,
)
from reelbasket.plans.title_baskets import credited_names
from reelbasket.runtime.parallel import run_for_each_key, run_in_parallel
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.tables import Tables


def name_memberships(catalog: Tables, bridge: str) -> StagedFrame:
    """Return the distinct (title, name) pairs in one credit table."""
    return distinct_memberships(credited_names(catalog, bridge))


def name_counts(
    catalog: Tables, min_count: int = PROLIFIC_TEAM_THRESHOLDS.min_count
) -> DataFrame:
    """Count total and shared titles per credit table and name, and flag the frequent names."""
    memberships = distinct_memberships(credited_names(catalog), by=["bridge"])
    title_layout = KeyLayout.of(memberships.frame, "basket", n_rows=memberships.rows)
    return (
        item_counts(memberships.frame, by=["bridge"], by_basket=title_layout)
        .withColumnRenamed("item", "primary_name")
        .withColumn("is_frequent", F.col("n_baskets") >= min_count)
    )


def find_ambiguous_names(catalog: Tables) -> DataFrame:
    """Find names shared by several people in a credit table, each with its most credited person."""
    people = catalog["person"].select("nconst", "primary_name").dropna()
    shared_names = stage(
        people.groupBy("primary_name").count().filter(F.col("count") > 1)
    )
    same_name_people = stage(
        people.join(shared_names.lookup, "primary_name", "left_semi")
    )
    credits = stage(catalog["credit"].join(same_name_people.lookup, "nconst")).frame
    group_keys = ["bridge", "primary_name"]
    top_person = F.min(F.struct((-F.col("count")).alias("fewer"), "nconst"))
    person_stats = (
        credits.groupBy(*group_keys, "nconst")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_people"),
            top_person["nconst"].alias("top_nconst"),
            F.max("count").alias("top_titles"),
        )
        .filter(F.col("n_people") > 1)
    )
    title_counts = credits.groupBy(*group_keys).agg(
        F.count_distinct("tconst").alias("n_titles")
    )
    return person_stats.join(title_counts, group_keys).select(
        *group_keys, "n_people", "n_titles", "top_nconst", "top_titles"
    )


def stage_counts(
    spark: SparkSession,
    catalog: Tables,
    bridges: Sequence[str] = ("directs", "produces"),
    thresholds: Thresholds = PROLIFIC_TEAM_THRESHOLDS,
) -> DataFrame:
    """Count the data remaining at each stage of team mining, per credit table."""

    def compute_counts(bridge: str) -> dict[str, int]:
        pruning = Pruning(name_memberships(catalog, bridge), thresholds.min_count)
        mined = mine_pruned(pruning, thresholds)
        return {**mined.input_counts, **mined.encoded_width(), **mined.result_counts}

    counts = run_for_each_key(spark, compute_counts, bridges)
    schema = ", ".join(
        ["bridge string", *(f"{name} long" for name in counts[bridges[0]])]
    )
    return literal_frame(
        spark, ({"bridge": name, **counts[name]} for name in bridges), schema
    )


def compare_pruning_orders(
    catalog: Tables,
    bridge: str = "directs",
    thresholds: Thresholds = PROLIFIC_TEAM_THRESHOLDS,
) -> DataFrame:
    """Compare rule confidence with and without single-name titles counting towards ``min_count``.

    Director mining counts them when run on the tables, but not when run on the documents.
    """
    memberships = name_memberships(catalog, bridge)
    join_keys = ["antecedents", "consequents"]

    def compute_confidences(count_solo: bool, output_col: str) -> DataFrame:
        itemsets = team_itemsets(
            Pruning(memberships, thresholds.min_count, count_solo), thresholds
        )
        rules = association_rules(itemsets, thresholds.min_confidence)
        return rules.select(*join_keys, F.col("confidence").alias(output_col))

    with_solo, without_solo = run_in_parallel(
        memberships.frame.sparkSession,
        lambda: compute_confidences(True, "confidence_tables"),
        lambda: compute_confidences(False, "confidence_documents"),
    )
    return with_solo.join(without_solo, join_keys, "full")


def stable_cores(
    catalog: Tables, bridge: str = "directs", min_counts: Sequence[int] = (5, 500)
) -> DataFrame:
    """Prune the baskets iteratively until convergence, for each ``min_count``."""
    memberships = name_memberships(catalog, bridge)
    spark = memberships.frame.sparkSession
    cores = run_for_each_key(
        spark, lambda count: prune_until_stable(memberships, count), min_counts
    )
    return union_with_label(cores, "min_count")


def encode_names(catalog: Tables, bridge: str, vocabulary_dir: str) -> DataFrame:
    """Publish an indexed vocabulary of all names and encode each title's names as indices."""
    memberships = name_memberships(catalog, bridge).frame
    vocabulary = publish_vocabulary(
        memberships.sparkSession, memberships, vocabulary_dir
    )
    size = F.lit(vocabulary.size).cast("long").alias("vocabulary_size")
    return vocabulary.indices(memberships).select(
        F.col("basket").alias("tconst"), "indices", size
    )
