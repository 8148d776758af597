"""Apply a feed of raw JSON documents to the stored collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from reelbasket.model.documents import COLLECTIONS, FEED
from reelbasket.model.specs import Collection
from reelbasket.operators.frames import union_with_label
from reelbasket.operators.json_shapes import profile_json_fields
from reelbasket.operators.merge import first_per_key, upsert_rows
from reelbasket.operators.validation import parse_documents, validate_messages
from reelbasket.runtime.parallel import run_for_each_key, run_in_parallel
from reelbasket.runtime.staging import stage
from reelbasket.sources.collections import (
    newest_first,
    read_collection,
    write_collection,
)
from reelbasket.sources.releases import Release, new_release
from reelbasket.sources.tables import Tables, write_parquet

OUTCOMES = "outcomes"
OUTCOME_SCHEMA = "feed_id long, document_id long, outcome string"
QUARANTINE_COLUMNS = (*FEED.columns, "faults")

_OUTCOME_NAMES = ("inserted", "duplicate", "invalid")


def validate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``feed_id`` and add ``is_valid``, ``faults`` and ``document_id``."""
    return stage(validate_messages(feed.dropDuplicates(["feed_id"]), COLLECTIONS)).frame


def target_collection() -> Column:
    """Return a message's ``collection_name``, or ``other`` if the collection is unknown."""
    name = F.col("collection_name")
    return (
        F.when(name.isin(*COLLECTIONS), name)
        .otherwise("other")
        .alias("collection_name")
    )


def profile_feed_schema(feed: DataFrame) -> DataFrame:
    """Profile the declared and undeclared JSON fields in each collection's deduplicated messages,
    to help revise its validator.
    """
    messages = feed.dropDuplicates(["feed_id"]).select(
        "feed_id", target_collection(), "body"
    )
    return profile_json_fields(messages, "collection_name", "feed_id")


def quarantine_invalid(validated: DataFrame, path: str) -> int:
    """Write invalid messages with their validation errors, and return the row count."""
    return write_parquet(
        validated.filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS), path
    )


def insert_documents(
    spark: SparkSession, collections: Tables, feed: DataFrame, output_dir: str
) -> Release:
    """Insert new valid documents and publish the collections. Existing documents are unchanged.

    If several messages share a new id, the earliest received is inserted. The release also records
    the outcome of every message and quarantines the rejected ones.
    """
    classified = stage(
        _classify_inserts(validate_feed(feed), collections),
        **{name: F.count_if(F.col("outcome") == name) for name in _OUTCOME_NAMES},
    )
    is_inserted = F.col("outcome") == "inserted"
    outcomes = classified.frame.select("feed_id", "document_id", "outcome")
    rejected = classified.frame.filter(~is_inserted).select(
        *QUARANTINE_COLUMNS, "outcome"
    )
    with new_release(spark, output_dir, "insert_documents") as release:

        def append_documents(name: str) -> None:
            messages = classified.frame.filter(
                is_inserted & (F.col("collection_name") == name)
            )
            documents = collections[name].unionByName(
                parse_documents(messages, COLLECTIONS[name])
            )
            write_collection(documents, COLLECTIONS[name], release.path(name))

        run_in_parallel(
            spark,
            lambda: run_for_each_key(spark, append_documents, COLLECTIONS),
            lambda: outcomes.write.parquet(release.path(OUTCOMES)),
            lambda: rejected.write.parquet(release.quarantine_path(FEED.name)),
        )
        release.report.update(classified.metrics)
    return release


def _classify_inserts(validated: DataFrame, collections: Tables) -> DataFrame:
    key_columns = ["collection_name", "document_id"]
    stored_ids = {
        name: collections[name].select(F.col(collection.id_column).alias("document_id"))
        for name, collection in COLLECTIONS.items()
    }
    valid_messages = validated.filter("is_valid").select(
        *key_columns, "received_at", "feed_id"
    )
    inserts = (
        first_per_key(valid_messages, key_columns, ["received_at", "feed_id"])
        .join(union_with_label(stored_ids, "collection_name"), key_columns, "left_anti")
        .select("feed_id", F.lit(True).alias("is_new"))
    )
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("is_valid"), "duplicate")
        .otherwise("invalid")
    )
    return validated.join(inserts, "feed_id", "left").withColumn("outcome", outcome)


def upsert_documents(
    spark: SparkSession,
    stored: DataFrame,
    collection: Collection,
    feed: DataFrame,
    output_dir: str,
) -> Release:
    """Upsert the latest valid version of each document in the feed and publish the collection.

    An upsert replaces the whole document and records the source message's ``feed_id`` in it.
    """
    validated = validate_feed(feed.filter(F.col("collection_name") == collection.name))
    latest_messages = first_per_key(
        validated.filter("is_valid"), ["document_id"], newest_first()
    )
    incoming = stage(parse_documents(latest_messages, collection, "feed_id"))
    merged = upsert_rows(stored, incoming, collection.id_column)
    with new_release(spark, output_dir, "upsert_documents") as release:
        n_invalid, _ = run_in_parallel(
            spark,
            lambda: quarantine_invalid(validated, release.quarantine_path(FEED.name)),
            lambda: write_collection(merged, collection, release.path(collection.name)),
        )
        release.report.update(upserted=incoming.rows, invalid=n_invalid)
    return release


def read_upserted(
    spark: SparkSession, release: Release, collection: Collection
) -> DataFrame:
    """Read an upserted collection with ``feed_id``, which is null for documents not upserted."""
    path = release.path(collection.name)
    return read_collection(spark, collection, path, StructField("feed_id", LongType()))
