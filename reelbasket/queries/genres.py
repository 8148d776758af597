"""Genre co-occurrence queries: frequent itemsets, association rules and related analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbasket.functions.ratios import Ratio
from reelbasket.operators.itemset_views import apriori_candidates, most_frequent
from reelbasket.operators.itemsets import FrequentItemsets
from reelbasket.operators.rules import (
    association_rules,
    interest_measures,
    strongest_rules,
)
from reelbasket.plans import estimates, genre_studies
from reelbasket.plans.mining import (
    GENRE_THRESHOLDS,
    REPORT_TOP_K,
    basket_itemsets,
    mine_and_report,
)
from reelbasket.plans.title_baskets import genre_baskets, list_baskets
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.collections import open_collections


def genre_rules_tables(
    spark: SparkSession, data_dir: str, **thresholds: Ratio
) -> DataFrame:
    """Mine genre rules from the catalogue tables, by default at 1% support and 50% confidence."""
    return mine_and_report(
        "genre_rules_tables", open_catalog(spark, data_dir), **thresholds
    )


def genre_rules_documents(
    spark: SparkSession, data_dir: str, **thresholds: Ratio
) -> DataFrame:
    """Mine genre rules from the title documents, by default at 1% support and 50% confidence."""
    return mine_and_report(
        "genre_rules_documents", open_collections(spark, data_dir), **thresholds
    )


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent genre itemsets in the catalogue."""
    return most_frequent(_catalog_itemsets(spark, data_dir), REPORT_TOP_K)


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest genre rules mined from the title documents."""
    baskets = list_baskets(open_collections(spark, data_dir)["titles"], "genres")
    itemsets = basket_itemsets(baskets, GENRE_THRESHOLDS)
    rules_df = association_rules(itemsets, GENRE_THRESHOLDS.min_confidence)
    return strongest_rules(rules_df, REPORT_TOP_K)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's genre rules with additional interest measures, such as leverage."""
    rules_df = association_rules(
        _catalog_itemsets(spark, data_dir), GENRE_THRESHOLDS.min_confidence
    )
    return interest_measures(rules_df)


def apriori_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate genre itemsets at each Apriori level, both frequent and infrequent."""
    return apriori_candidates(_catalog_itemsets(spark, data_dir))


def _catalog_itemsets(spark: SparkSession, data_dir: str) -> FrequentItemsets:
    return basket_itemsets(
        genre_baskets(open_catalog(spark, data_dir)), GENRE_THRESHOLDS
    )


def one_hot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each title's genres, with one boolean column per known genre."""
    return genre_studies.one_hot_genres(open_catalog(spark, data_dir))


def genre_rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine genre rules for each title type and decade."""
    return genre_studies.rules_by_segment(open_catalog(spark, data_dir))


def genre_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine genre rules from titles before 2015 and evaluate them on titles from 2015 onwards."""
    return genre_studies.rule_drift(open_catalog(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre itemsets and rules at twelve pairs of support and confidence thresholds."""
    return genre_studies.threshold_sweep(open_catalog(spark, data_dir))


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing genres for title documents using the catalogue's association rules."""
    titles_df = open_collections(spark, data_dir)["titles"]
    return genre_studies.suggest_genres(open_catalog(spark, data_dir), titles_df)


def genre_combination_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings for each frequent genre itemset."""
    return genre_studies.combination_ratings(open_catalog(spark, data_dir))


def cluster_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to one of eight genre clusters."""
    profiles_path = new_scratch_dir(spark, "genre-profiles")
    return genre_studies.genre_profiles(open_catalog(spark, data_dir), profiles_path)


def sampled_genre_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent genre itemsets from a sample of about 50,000 title documents."""
    return estimates.sampled_genre_itemsets(open_collections(spark, data_dir)["titles"])
