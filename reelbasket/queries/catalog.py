"""Load, update, export and query the catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.model.catalog import RATING, TABLES, TITLE
from reelbasket.plans import (
    ad_hoc,
    cleaning,
    deletes,
    external,
    loading,
    publishing,
    refresh,
)
from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.reporting import report
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.dump import open_dump
from reelbasket.sources.jdbc import Database, in_memory_database
from reelbasket.sources.named_tables import NamedTables
from reelbasket.sources.tables import Tables
from reelbasket.sources.tsv import load_typed_tsv, validate_for_tsv, write_tsv

JDBC_URL_SETTING = "spark.reelbasket.jdbc.url"

NAMELESS_PEOPLE_AND_ADULT_GENRE = {
    "person": "primary_name IS NULL OR primary_name = ''",
    "genre": "genre_name = 'Adult'",
}


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the dump; return input, rejected, purged and stored row counts per table."""
    cleaned = _load_cleaned_tables(spark, data_dir)
    release = loading.load_catalog(spark, cleaned, new_scratch_dir(spark, "catalog"))
    return deletes.reconcile_tables(spark, release, "n_stored")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full dump; return retained, incoming, purged and stored row counts per table."""
    catalog = open_catalog(spark, data_dir)
    cleaned = _load_cleaned_tables(spark, data_dir, with_orphans=True)
    release = refresh.refresh_catalog(
        spark, catalog, cleaned, new_scratch_dir(spark, "catalog")
    )
    return deletes.reconcile_tables(spark, release, "n_stored")


def _load_cleaned_tables(
    spark: SparkSession, data_dir: str, with_orphans: bool = False
) -> Tables:
    output_dir = new_scratch_dir(spark, "cleaned")
    cleaning.clean_dump(spark, data_dir, output_dir)
    return cleaning.open_cleaned(spark, output_dir, with_orphans)


def check_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored catalogue rows that violate each constraint, since Parquet enforces none."""
    return loading.constraint_report(spark, open_catalog(spark, data_dir))


def purge_adult_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete adult titles; return before and after row counts per table."""
    return _run_cascade_delete(spark, data_dir, deletes.ADULT_TITLES)


def cascade_person_and_genre_deletes(
    spark: SparkSession,
    data_dir: str,
    conditions: deletes.Conditions = NAMELESS_PEOPLE_AND_ADULT_GENRE,
) -> DataFrame:
    """Delete unnamed people and the Adult genre; return before and after row counts per table."""
    return _run_cascade_delete(spark, data_dir, conditions)


def _run_cascade_delete(
    spark: SparkSession, data_dir: str, conditions: deletes.Conditions
) -> DataFrame:
    catalog = open_catalog(spark, data_dir)
    release = deletes.delete_rows(
        spark, catalog, conditions, new_scratch_dir(spark, "catalog")
    )
    return deletes.reconcile_tables(spark, release, "n_after").filter(
        F.col("table_name") != "genre"
    )


def merge_dump_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert titles from the dump and return the table with each row's merge action."""
    catalog = open_catalog(spark, data_dir)
    dump = open_dump(spark, data_dir)
    output_dir = new_scratch_dir(spark, "titles")
    release = refresh.merge_titles(spark, catalog, dump, output_dir, cascade=False)
    return refresh.read_merged(spark, release, TITLE)


def merge_dump_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ratings from the dump and return the table with each row's merge action."""
    catalog = open_catalog(spark, data_dir)
    dump = open_dump(spark, data_dir)
    release = refresh.merge_ratings(
        spark, catalog, dump, new_scratch_dir(spark, "ratings")
    )
    return refresh.read_merged(spark, release, RATING)


def tsv_export_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the title table through unquoted TSV, quarantining rows it cannot represent."""
    folder = new_scratch_dir(spark, "export")
    titles = validate_for_tsv(open_catalog(spark, data_dir)["title"])
    _, counts = run_in_parallel(
        spark,
        lambda: write_tsv(titles.accepted, f"{folder}/title.tsv"),
        lambda: titles.quarantine(f"{folder}/quarantine"),
    )
    report(
        "export_tsv",
        {"written": counts.accepted, "set_aside": counts.rejected, "folder": folder},
    )
    return load_typed_tsv(spark, f"{folder}/title.tsv", TITLE.schema)


def sql_named_credits(
    spark: SparkSession, data_dir: str, statement: str = ad_hoc.NAMED_CREDITS
) -> DataFrame:
    """Run SQL on the catalogue; by default, list every credit with its title and person name."""
    return ad_hoc.run_sql(spark, open_catalog(spark, data_dir), statement)


def publish_named_tables(
    spark: SparkSession, data_dir: str, database: str = publishing.DEFAULT_DATABASE
) -> DataFrame:
    """Publish the nine metastore tables; return each column's type, default and statistics."""
    target = NamedTables(spark, database)
    output_dir = new_scratch_dir(spark, "named-tables")
    publishing.publish_tables(open_catalog(spark, data_dir), target, output_dir)
    return target.describe(TABLES)


def load_external_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue over JDBC; return input, rejected and read-back row counts per table.

    The target is the session's ``spark.reelbasket.jdbc.url``. If unset, a single-process session
    does a trial load into an in-memory Derby database, which is visible only to that process.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    database = Database(spark, url) if url else in_memory_database(spark)
    quarantine_dir = new_scratch_dir(spark, "quarantine-database")
    return external.load_database(
        open_catalog(spark, data_dir), database, quarantine_dir
    )
