"""Clean a raw dump, either in full or one table at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbasket.plans import cleaning
from reelbasket.runtime.reporting import report
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.dump import open_dump


def clean_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight load-ready files and return their row, title and person counts."""
    output_dir = new_scratch_dir(spark, "cleaned")
    cleaning.clean_dump(spark, data_dir, output_dir)
    return cleaning.describe_cleaned(spark, cleaning.open_cleaned(spark, output_dir))


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted columns in the raw titles and flag rows that cannot be repaired."""
    return cleaning.repair_shifted_rows(open_dump(spark, data_dir)["title_basics"])


def build_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable person rows with typed columns and numeric ids."""
    return _build(spark, data_dir, "person")


def build_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title rows that parse after repair, with typed columns and numeric ids."""
    return _build(spark, data_dir, "title")


def build_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable ratings, rounded to one decimal place."""
    return _build(spark, data_dir, "rating")


def build_has_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw titles' comma-separated genres into one row per title and genre."""
    return _build(spark, data_dir, "has_genre")


def build_acts_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct acting credits whose title and person are in the dump."""
    return _build(spark, data_dir, "acts_in")


def build_directs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct director credits from crew lists and principals, excluding orphans."""
    return _build(spark, data_dir, "directs")


def build_produces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct producer credits whose title and person are in the dump."""
    return _build(spark, data_dir, "produces")


def build_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct writer credits from crew lists and principals, excluding orphans."""
    return _build(spark, data_dir, "writes")


def _build(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Clean one table, quarantine the invalid rows and report the counts."""
    validated = cleaning.clean_table(open_dump(spark, data_dir), table)
    quarantine_dir = new_scratch_dir(spark, f"quarantine-{table}")
    counts = cleaning.cleaning_counts(table, validated.quarantine(quarantine_dir))
    report(f"build_{table}", {**counts, "quarantine": quarantine_dir})
    return validated.accepted
