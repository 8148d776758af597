"""Schemas for the three document collections and their ingestion feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from reelbasket.model.catalog import PERSON, RATING, TITLE
from reelbasket.model.specs import Collection, Field, Record

# Maximum number of documents per stored file or insert.
BATCH_SIZE = 10_000

# Maps each credit table to the array field that embeds it in a title document.
CREDIT_LISTS = {
    "acts_in": "actors",
    "directs": "directors",
    "produces": "producers",
    "writes": "writers",
}

TITLES = Collection(
    "titles",
    (
        *TITLE.fields,
        Field("genres", ArrayType(StringType())),
        *(Field(name, ArrayType(LongType())) for name in CREDIT_LISTS.values()),
    ),
)

PERSONS = Collection("persons", PERSON.fields)

RATINGS = Collection(
    "ratings",
    tuple(
        (
            replace(field, data_type=DoubleType())
            if field.name == "average_rating"
            else field
        )
        for field in RATING.fields
    ),
)

COLLECTIONS = {collection.name: collection for collection in (TITLES, PERSONS, RATINGS)}

# One JSON document per message. Timestamps are UTC; messages with the same id are duplicates.
FEED = Record(
    "doc_feed",
    (
        Field("feed_id", LongType(), required=True),
        Field("collection_name", StringType()),
        Field("changed_at", TimestampNTZType()),
        Field("received_at", TimestampNTZType(), required=True),
        Field("body", StringType()),
    ),
)
