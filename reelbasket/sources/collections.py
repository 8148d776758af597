"""Read and write document collections as Parquet or JSON Lines.

Stored documents use ``_id`` and camelCase field names. DataFrames use the catalog's column names.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from reelbasket.model.catalog import RATING
from reelbasket.model.documents import (
    BATCH_SIZE,
    COLLECTIONS,
    FEED,
    PERSONS,
    RATINGS,
    TITLES,
)
from reelbasket.model.specs import Collection
from reelbasket.operators.frames import union_with_label
from reelbasket.operators.key_filters import KeyFilter
from reelbasket.operators.merge import first_per_key, upsert_rows
from reelbasket.runtime.staging import stage
from reelbasket.sources import files
from reelbasket.sources.batch_log import BatchLog
from reelbasket.sources.id_order import read_id_ranges
from reelbasket.sources.releases import PublishedOutput, Release
from reelbasket.sources.tables import LazyTables, Tables, read_parquet

TOMBSTONE_COLUMN = "_removed"
# Message metadata stored with each document so a late-arriving older version cannot overwrite it.
VERSION_SCHEMA = StructType([FEED.schema["feed_id"], FEED.schema["changed_at"]])

# Name and stored schema of the flat table backing each collection.
_FLAT_TABLES = {
    TITLES.name: ("title_docs", TITLES.schema),
    PERSONS.name: ("cat_person", PERSONS.schema),
    RATINGS.name: ("cat_rating", RATING.schema),
}


def newest_first() -> list[Column]:
    """Return sort expressions that rank versions newest first, regardless of arrival order."""
    return [F.desc_nulls_last("changed_at"), F.desc("feed_id")]


def to_documents(df: DataFrame, collection: Collection) -> DataFrame:
    return df.withColumnsRenamed(collection.stored_names)


def from_documents(documents_df: DataFrame, collection: Collection) -> DataFrame:
    column_mapping = {
        stored_name: name for name, stored_name in collection.stored_names.items()
    }
    return documents_df.withColumnsRenamed(column_mapping)


def write_collection(
    df: DataFrame, collection: Collection, path: str, batch_size: int = BATCH_SIZE
) -> None:
    """Write documents to Parquet with at most ``batch_size`` records per file."""
    to_documents(df, collection).write.option("maxRecordsPerFile", batch_size).parquet(
        path
    )


def read_collection(
    spark: SparkSession, collection: Collection, path: str, *extra_fields: StructField
) -> DataFrame:
    schema = StructType([*collection.stored_schema, *extra_fields])
    return from_documents(read_parquet(spark, path, schema), collection)


def write_json_lines(df: DataFrame, collection: Collection, path: str) -> None:
    """Export one JSON object per line, including null fields."""
    documents_df = to_documents(df.select(*collection.columns), collection)
    documents_df.write.json(path, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, collection: Collection, path: str
) -> DataFrame:
    """Read a JSON Lines export with the collection's schema, failing on malformed records."""
    documents_df = spark.read.schema(collection.stored_schema).json(
        path, mode="FAILFAST"
    )
    return from_documents(documents_df, collection)


@dataclass(frozen=True)
class StoredCollection:
    """A merge-on-read collection: a ``base`` snapshot and later ``changes``, oldest first.

    The base ``layout`` is ``documents``, a flat ``table``, or ``batches`` in a log. Each change is
    a full document or a tombstone. The last change for an ID takes precedence or, if the collection
    is ``versioned``, the one from the newest message. Storing changes separately avoids rewriting
    the whole collection for a small update.
    """

    name: str
    base: str
    layout: str = "documents"
    changes: Sequence[str] = ()
    versioned: bool = False

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str, name: str) -> StoredCollection:
        """Locate the latest stored collection in ``data_dir``, falling back to its flat table."""
        path = PublishedOutput(spark, data_dir).find(name, f"{name}.json")
        if path and path.endswith(".json"):
            return cls(**json.loads(files.read_file(spark, path)))
        if path:
            return cls(name, path)
        if (
            BatchLog(
                spark, f"{data_dir}/{name}", COLLECTIONS[name].stored_schema
            ).last_batch
            >= 0
        ):
            return cls(name, f"{data_dir}/{name}", "batches")
        return cls(name, f"{data_dir}/{_FLAT_TABLES[name][0]}.parquet", "table")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current documents, including the :data:`VERSION_SCHEMA` columns if versioned."""
        return self._current(spark, None)

    def fetch(self, spark: SparkSession, id_filter: KeyFilter) -> DataFrame:
        """Read current documents by ID, skipping most other data if the base is sorted by ID."""
        return self._current(spark, id_filter)

    def _current(self, spark: SparkSession, id_filter: KeyFilter | None) -> DataFrame:
        collection = COLLECTIONS[self.name]
        version_fields = VERSION_SCHEMA.fields if self.versioned else []
        key = collection.id_column

        def filter_by_id(documents_df: DataFrame) -> DataFrame:
            return id_filter.matching(documents_df, key) if id_filter else documents_df

        base_df = filter_by_id(self._read_base(spark, version_fields, id_filter))
        if not self.changes:
            return base_df
        extra_fields = [*version_fields, StructField(TOMBSTONE_COLUMN, BooleanType())]
        change_sets = (
            read_collection(spark, collection, path, *extra_fields)
            for path in self.changes
        )
        order_by = newest_first() if self.versioned else [F.desc("set_number")]
        changes_df = filter_by_id(
            union_with_label(dict(enumerate(change_sets)), "set_number")
        )
        latest = stage(first_per_key(changes_df, [key], order_by))
        if self.versioned:
            matched_base_df = base_df.join(latest.lookup, key, "left_semi")
            candidates_df = latest.frame.unionByName(
                matched_base_df, allowMissingColumns=True
            )
            latest = stage(first_per_key(candidates_df, [key], order_by))
        current_df = upsert_rows(base_df, latest, key).filter(
            f"{TOMBSTONE_COLUMN} IS NOT TRUE"
        )
        return current_df.select(*base_df.columns)

    def with_changes(self, release: Release, changes_df: DataFrame) -> StoredCollection:
        """Write a change set to ``release`` and return a collection that includes it."""
        path = release.path(f"{self.name}_changes")
        write_collection(changes_df, COLLECTIONS[self.name], path)
        return replace(self, changes=(*self.changes, path))

    def publish(
        self, spark: SparkSession, release: Release, fold: bool = False
    ) -> None:
        """Publish to ``release`` by reference, or as a compacted copy if ``fold`` is set."""
        if fold:
            write_collection(
                self.read(spark), COLLECTIONS[self.name], release.path(self.name)
            )
        else:
            base, *changes = (
                files.qualify_path(spark, path) for path in (self.base, *self.changes)
            )
            manifest = json.dumps(asdict(replace(self, base=base, changes=changes)))
            files.create_file(spark, release.path(f"{self.name}.json"), manifest)

    def _read_base(
        self,
        spark: SparkSession,
        extra_fields: list[StructField],
        id_filter: KeyFilter | None,
    ) -> DataFrame:
        collection = COLLECTIONS[self.name]
        if self.layout == "table":
            schema = StructType([*_FLAT_TABLES[self.name][1], *extra_fields])
            target_schema = StructType([*collection.schema, *extra_fields])
            return read_parquet(spark, self.base, schema).to(target_schema)
        schema = StructType([*collection.stored_schema, *extra_fields])
        if self.layout == "batches":
            return from_documents(BatchLog(spark, self.base, schema).read(), collection)
        if id_filter is None:
            return from_documents(read_parquet(spark, self.base, schema), collection)
        return from_documents(
            read_id_ranges(spark, self.base, schema, "_id", id_filter.spans), collection
        )


def open_collections(spark: SparkSession, data_dir: str) -> Tables:
    """Open the latest stored collections in ``data_dir``, with all committed changes applied."""

    def open_collection(name: str) -> DataFrame:
        documents_df = StoredCollection.find(spark, data_dir, name).read(spark)
        return documents_df.select(*COLLECTIONS[name].columns)

    return LazyTables(COLLECTIONS, open_collection)


def open_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages from ``doc_feed.parquet``."""
    return read_parquet(spark, f"{data_dir}/{FEED.name}.parquet", FEED.schema)
