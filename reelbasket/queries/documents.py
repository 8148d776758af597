"""Queries that build, validate, update and read the document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.model.documents import CREDIT_LISTS, PERSONS, RATINGS, TITLES
from reelbasket.model.specs import Collection
from reelbasket.plans import documents, feeds, lookups, migration, resumable_migration
from reelbasket.runtime.reporting import report
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.collections import (
    StoredCollection,
    open_collections,
    open_feed,
    read_collection,
    read_json_lines,
    write_json_lines,
)
from reelbasket.sources.tables import read_parquet


def migrate_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all three collections and return read, rejected and stored row counts for each."""
    catalog = open_catalog(spark, data_dir)
    release = migration.migrate_collections(
        spark, catalog, new_scratch_dir(spark, "collections")
    )
    return migration.reconcile_collections(spark, release)


def title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and return the titles collection: valid titles with genres and four credit lists."""
    return _migrate_collection(spark, data_dir, TITLES)


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and return the persons collection."""
    return _migrate_collection(spark, data_dir, PERSONS)


def rating_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and return the ratings collection."""
    return _migrate_collection(spark, data_dir, RATINGS)


def _migrate_collection(
    spark: SparkSession, data_dir: str, collection: Collection
) -> DataFrame:
    catalog = open_catalog(spark, data_dir)
    output_dir = new_scratch_dir(spark, collection.name)
    release = migration.migrate_collections(
        spark, catalog, output_dir, [collection.name]
    )
    return read_collection(spark, collection, release.path(collection.name))


def resume_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the title migration halfway, resume it to completion, then rerun it as a no-op.

    Returns each stored document's list sizes and the run that wrote it.
    """
    catalog = open_catalog(spark, data_dir)
    output_dir = new_scratch_dir(spark, "titles")
    resumable_migration.migrate_pending_titles(
        spark, catalog, output_dir, n_waves=2, stop_after=1
    )
    for _ in range(2):
        resumable_migration.migrate_pending_titles(
            spark, catalog, output_dir, n_waves=1
        )
    return resumable_migration.migrated_titles(spark, output_dir).select(
        "tconst",
        F.size("genres").alias("n_genres"),
        F.size(F.concat(*CREDIT_LISTS.values())).alias("n_credits"),
        resumable_migration.RUN_COLUMN,
    )


def stale_title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find migrated titles that are missing, unexpected or out of sync with the catalogue."""
    titles_df = _previous_migration(data_dir).read(spark)
    return migration.stale_titles(open_catalog(spark, data_dir), titles_df)


def migrate_changed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate titles incrementally, marking each as inserted, rebuilt, deleted or unchanged."""
    catalog = open_catalog(spark, data_dir)
    stored_titles = _previous_migration(data_dir)
    output_dir = new_scratch_dir(spark, "titles")
    release = migration.migrate_changed_titles(
        spark, catalog, stored_titles, output_dir
    )
    return migration.read_changed_titles(spark, release)


def _previous_migration(data_dir: str) -> StoredCollection:
    return StoredCollection(TITLES.name, f"{data_dir}/migrated_titles.parquet", "table")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the title documents to JSON Lines and read them back."""
    path = new_scratch_dir(spark, "titles-json")
    write_json_lines(open_collections(spark, data_dir)["titles"], TITLES, path)
    return read_json_lines(spark, TITLES, path)


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each feed message and quarantine invalid messages."""
    validated_df = feeds.validate_feed(open_feed(spark, data_dir))
    quarantine_dir = new_scratch_dir(spark, "quarantine-feed")
    n_invalid = feeds.quarantine_invalid(validated_df, quarantine_dir)
    report("validate_documents", {"invalid": n_invalid, "quarantine": quarantine_dir})
    return validated_df.select("feed_id", "is_valid", "faults")


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields, types and lengths in the feed's documents, at any nesting depth."""
    return feeds.profile_feed_schema(open_feed(spark, data_dir))


def insert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed documents and return each message's outcome: inserted, duplicate or invalid."""
    collections = open_collections(spark, data_dir)
    feed = open_feed(spark, data_dir)
    release = feeds.insert_documents(
        spark, collections, feed, new_scratch_dir(spark, "collections")
    )
    return read_parquet(spark, release.path(feeds.OUTCOMES), feeds.OUTCOME_SCHEMA)


def upsert_title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each title in the feed and return the collection."""
    titles_df = open_collections(spark, data_dir)["titles"]
    feed = open_feed(spark, data_dir)
    release = feeds.upsert_documents(
        spark, titles_df, TITLES, feed, new_scratch_dir(spark, "titles")
    )
    return feeds.read_upserted(spark, release, TITLES)


def check_document_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person IDs in title documents that are missing from the persons collection."""
    return documents.unknown_people(open_collections(spark, data_dir))


def lookup_referenced_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directors referenced by title documents, with their title counts."""
    titles_df = open_collections(spark, data_dir)[TITLES.name]
    persons = StoredCollection.find(spark, data_dir, PERSONS.name)
    return documents.referenced_people(titles_df, persons, "directors")


def fetch_documents_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collections sorted by ID, then look up the document for each valid message."""
    output_dir = new_scratch_dir(spark, "collections")
    lookups.store_by_id(spark, open_collections(spark, data_dir), output_dir)
    return lookups.fetch_offered(spark, output_dir, open_feed(spark, data_dir))


def resolve_credit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the person IDs in each title document's four credit lists to names."""
    return documents.credit_names(open_collections(spark, data_dir))


def documents_to_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the credit bridge tables from the title documents."""
    output_dir = new_scratch_dir(spark, "credits")
    documents.normalise_credits(spark, open_collections(spark, data_dir), output_dir)
    return open_catalog(spark, output_dir)["credit"]


def person_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's titles by credit type, in pages of 1,000."""
    catalog = open_catalog(spark, data_dir)
    release = documents.write_filmographies(
        spark, catalog, new_scratch_dir(spark, "filmographies")
    )
    return read_parquet(
        spark, release.path(documents.FILMOGRAPHIES), documents.FILMOGRAPHY_SCHEMA
    )
