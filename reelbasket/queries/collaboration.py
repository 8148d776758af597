"""Collaboration graph and career analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbasket.plans import careers, collaboration, estimates
from reelbasket.sources.catalog import open_catalog


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's active years, professions, best-known titles and audience rating."""
    return careers.person_profiles(open_catalog(spark, data_dir))


def genre_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of genre debuts shared by at least five people, at 1% minimum support."""
    return careers.genre_sequences(open_catalog(spark, data_dir))


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's three most frequent collaborators."""
    return collaboration.top_collaborators(open_catalog(spark, data_dir)["credit"])


def approx_steady_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people whose title sets have a Jaccard similarity of at least 0.5."""
    return collaboration.steady_partners(open_catalog(spark, data_dir)["credit"])


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared titles."""
    return collaboration.collaboration_groups(open_catalog(spark, data_dir)["credit"])


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from the most credited person."""
    return collaboration.degrees_of_separation(open_catalog(spark, data_dir)["credit"])


def director_producer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from directors to producers."""
    return collaboration.director_producer_rules(
        open_catalog(spark, data_dir)["credit"]
    )


def director_genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each director's frequent genre itemsets."""
    return collaboration.director_genre_rules(open_catalog(spark, data_dir))


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of people per genre and role."""
    return estimates.people_per_genre(open_catalog(spark, data_dir))
