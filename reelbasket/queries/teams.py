"""Co-occurrence queries for directors, producers, actors and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbasket.functions.ratios import Ratio
from reelbasket.operators.baskets import MIN_RULE_SIZE, Pruning
from reelbasket.operators.encoding import UnseenItemPolicy, active_indices, vector_size
from reelbasket.operators.itemset_views import closed_itemsets
from reelbasket.operators.rules import productive_rules
from reelbasket.plans import estimates, features, name_studies
from reelbasket.plans.mining import (
    ANY_TEAM_THRESHOLDS,
    PROLIFIC_TEAM_THRESHOLDS,
    RULE_JOBS,
    mine_and_report,
    mine_baskets,
    mine_teams,
    team_itemsets,
)
from reelbasket.plans.title_baskets import credited_names, list_baskets, listed_names
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.collections import open_collections


def director_rules_tables(
    spark: SparkSession, data_dir: str, **thresholds: Ratio
) -> DataFrame:
    """Mine association rules from the catalog for directors with at least 500 titles."""
    return mine_and_report(
        "director_rules_tables", open_catalog(spark, data_dir), **thresholds
    )


def producer_rules_tables(
    spark: SparkSession, data_dir: str, **thresholds: Ratio
) -> DataFrame:
    """Mine association rules from the catalog for producers with at least 500 titles."""
    return mine_and_report(
        "producer_rules_tables", open_catalog(spark, data_dir), **thresholds
    )


def director_rules_documents(
    spark: SparkSession, data_dir: str, **thresholds: Ratio
) -> DataFrame:
    """Mine association rules from documents for directors with at least 500 co-directed titles."""
    collections = open_collections(spark, data_dir)
    return mine_and_report("director_rules_documents", collections, **thresholds)


def producer_rules_documents(
    spark: SparkSession, data_dir: str, **thresholds: Ratio
) -> DataFrame:
    """Mine association rules from documents for named producers with at least 500 titles."""
    collections = open_collections(spark, data_dir)
    return mine_and_report("producer_rules_documents", collections, **thresholds)


def productive_director_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-director rules in which every antecedent increases confidence."""
    mining_result = RULE_JOBS["director_rules_tables"].run(
        open_catalog(spark, data_dir)
    )
    return productive_rules(mining_result.rules)


def director_rules_unpruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine co-director rules supported by at least five titles, with no per-director minimum."""
    names_df = credited_names(open_catalog(spark, data_dir), "directs")
    return mine_teams(names_df, ANY_TEAM_THRESHOLDS).rule_table()


def actor_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cast member association rules supported by at least five titles."""
    names_df = credited_names(open_catalog(spark, data_dir), "acts_in")
    return mine_teams(names_df, ANY_TEAM_THRESHOLDS).rule_table()


def writer_rules_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine co-writer rules from documents by person ID, to distinguish people sharing a name."""
    baskets = list_baskets(
        open_collections(spark, data_dir)["titles"], "writers", MIN_RULE_SIZE
    )
    return mine_baskets(baskets, ANY_TEAM_THRESHOLDS).rule_table()


def prune_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned director baskets used as mining input."""
    return (
        _build_prolific_pruning(spark, data_dir, "directs")
        .baskets()
        .toDF("tconst", "basket")
    )


def director_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of prolific directors, with their support."""
    pruning = _build_prolific_pruning(spark, data_dir, "directs")
    return team_itemsets(pruning, PROLIFIC_TEAM_THRESHOLDS).with_support()


def closed_producer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of prolific producers that have no superset with equal support."""
    pruning = _build_prolific_pruning(spark, data_dir, "produces")
    return closed_itemsets(team_itemsets(pruning, PROLIFIC_TEAM_THRESHOLDS))


def _build_prolific_pruning(spark: SparkSession, data_dir: str, bridge: str) -> Pruning:
    memberships = name_studies.name_memberships(open_catalog(spark, data_dir), bridge)
    return Pruning(memberships, PROLIFIC_TEAM_THRESHOLDS.min_count)


def prune_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune director baskets until convergence, at minimum counts of 5 and 500 titles."""
    pruned_df = name_studies.stable_cores(open_catalog(spark, data_dir))
    return pruned_df.toDF("min_count", "tconst", "basket")


def compare_pruning_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare co-director rules with single-director titles dropped before and after counting."""
    return name_studies.compare_pruning_orders(open_catalog(spark, data_dir))


def mining_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts for each stage of director and producer mining."""
    return name_studies.stage_counts(spark, open_catalog(spark, data_dir))


def name_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per credited name and flag the names that meet the mining threshold."""
    return name_studies.name_counts(open_catalog(spark, data_dir))


def approx_name_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the title count per name."""
    return estimates.name_count_quantiles(open_catalog(spark, data_dir))


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mined names that are shared by multiple people."""
    return name_studies.find_ambiguous_names(open_catalog(spark, data_dir))


def one_hot_producers_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each title's producers as indices into the vocabulary of all producer names."""
    vocabulary_dir = new_scratch_dir(spark, "producer-vocabulary")
    return name_studies.encode_names(
        open_catalog(spark, data_dir), "produces", vocabulary_dir
    )


def document_producer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store document producers as vectors, using the saved catalog vocabulary.

    Out-of-vocabulary names map to the last index and are counted in ``n_unseen``.
    """
    scratch_dir = new_scratch_dir(spark, "producer-vectors")
    catalog_names_df = credited_names(open_catalog(spark, data_dir), "produces")
    features.publish_vocabulary(spark, catalog_names_df, scratch_dir)
    document_names_df = listed_names(open_collections(spark, data_dir), "producers")
    vectors_df = features.publish_vectors(
        spark, document_names_df, scratch_dir, scratch_dir, UnseenItemPolicy.KEEP
    )
    return vectors_df.select(
        "tconst",
        active_indices(vectors_df.features).alias("indices"),
        vector_size(vectors_df.features).alias("vector_size"),
        "n_unseen",
    )
