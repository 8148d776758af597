"""Tests for external database support, using in-process fakes that open no ports."""

import pytest
from reelbasket.model.documents import RATINGS, TITLES
from reelbasket.queries.documents_sql import RATING_DOCUMENTS
from reelbasket.sources.document_store import DocumentStore, build_create_command
from tests.tables import frame


class FakeParquetConnector(DocumentStore):
    """Parquet-backed fake that exercises everything except the real connector."""

    def _address(self, collection):
        return {"path": f"{self.uri}/{collection.name}"}


def test_validators_match_collection_schemas():
    titles_schema = build_create_command(TITLES)["validator"]["$jsonSchema"]
    ratings_schema = build_create_command(RATINGS)["validator"]["$jsonSchema"]
    assert set(titles_schema["required"]) == {
        "_id",
        "isAdult",
        "primaryTitle",
        "titleType",
    }
    assert titles_schema["properties"]["endYear"] == {"bsonType": ["int", "null"]}
    assert titles_schema["properties"]["actors"]["items"] == {"bsonType": "long"}
    assert titles_schema["properties"]["titleType"]["maxLength"] == 50
    assert ratings_schema["properties"]["numVotes"] == {"bsonType": "int", "minimum": 0}
