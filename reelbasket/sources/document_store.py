"""Read and write collections in an external database using the MongoDB Spark connector."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from reelbasket.model.documents import BATCH_SIZE
from reelbasket.model.specs import Collection, Field
from reelbasket.sources.collections import from_documents, to_documents

# BSON type name for each Spark type supported in documents.
_BSON_TYPES = {
    "array": "array",
    "boolean": "bool",
    "double": "double",
    "integer": "int",
    "long": "long",
    "string": "string",
}


@dataclass(frozen=True)
class DocumentStore:
    """A document database accessed through the Spark data source named by ``connector``."""

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    connector: str = "mongodb"

    def write(self, df: DataFrame, collection: Collection) -> None:
        """Upsert documents in batches, omitting null fields as the validators expect.

        Documents are replaced by ``_id``, so task retries and reruns are idempotent.
        """
        to_documents(df, collection).write.format(self.connector).mode(
            "append"
        ).options(
            **self._address(collection),
            operationType="replace",
            upsertDocument=True,
            ignoreNullValues=True,
            ordered=False,
            maxBatchSize=BATCH_SIZE,
        ).save()

    def read(self, collection: Collection) -> DataFrame:
        """Read a collection. The connector pushes filters and projections down to the database."""
        reader = self.spark.read.format(self.connector).schema(collection.stored_schema)
        return from_documents(
            reader.options(**self._address(collection)).load(), collection
        )

    def _address(self, collection: Collection) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection.name,
        }


def build_create_command(collection: Collection) -> dict[str, Any]:
    """Build the database command that creates a collection with its JSON Schema validator."""
    stored_names = collection.stored_names
    schema = {
        "bsonType": "object",
        "required": [
            stored_names[column.name] for column in collection.fields if column.required
        ],
        "properties": {
            stored_names[column.name]: _json_schema_property(column)
            for column in collection.fields
        },
    }
    return {"create": collection.name, "validator": {"$jsonSchema": schema}}


def _json_schema_property(column: Field) -> dict[str, Any]:
    bson_type = _BSON_TYPES[column.data_type.typeName()]
    constraints = {
        "bsonType": [bson_type, "null"] if column.accepts_null else bson_type,
        "maxLength": column.max_length,
        "minimum": column.minimum,
        "maximum": column.maximum,
    }
    if isinstance(column.data_type, ArrayType):
        constraints["items"] = {
            "bsonType": _BSON_TYPES[column.data_type.elementType.typeName()]
        }
    return {
        keyword: value for keyword, value in constraints.items() if value is not None
    }
