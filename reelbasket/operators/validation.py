"""Validation of raw JSON documents against their collection's schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelbasket.functions.conditions import all_true_names, any_true
from reelbasket.functions.json_numbers import normalize_numbers_for_parsing
from reelbasket.functions.json_values import (
    cast_variant,
    parse_declared_fields,
    has_type,
)
from reelbasket.model.specs import Collection, Field
from reelbasket.operators.constraints import field_violations

UNKNOWN_COLLECTION = "#collection"
NOT_AN_OBJECT = "#json"


def validate_messages(
    messages: DataFrame, collections: Mapping[str, Collection]
) -> DataFrame:
    """Validate each message's JSON ``body`` against the schema for its ``collection_name``.

    Adds ``faults`` (the invalid field names, sorted ascending), ``is_valid``, and the
    ``document_id`` of valid messages. Types are not coerced. Undeclared fields are allowed, even if
    they contain an object with duplicate keys. Range checks use a number's exact value, regardless
    of its precision.
    """
    fields = F.col("_fields")
    violations = F.array(F.lit(UNKNOWN_COLLECTION))
    for name, collection in collections.items():
        matches_collection = F.col("collection_name") == name
        violations = F.when(
            matches_collection, _document_violations(collection)
        ).otherwise(violations)
    field_names = {
        name
        for collection in collections.values()
        for name in collection.stored_schema.names
    }
    is_valid = F.size("faults") == 0
    return (
        messages.withColumn(
            "_fields", parse_declared_fields(F.col("body"), sorted(field_names))
        )
        .withColumn("faults", violations)
        .select(
            *messages.columns,
            is_valid.alias("is_valid"),
            "faults",
            F.when(is_valid, cast_variant(fields["_id"], LongType())).alias(
                "document_id"
            ),
        )
    )


def parse_documents(
    messages: DataFrame, collection: Collection, *passthrough_cols: str
) -> DataFrame:
    """Parse valid messages into the typed columns of ``collection``, then ``passthrough_cols``.

    Floating-point fields get the double nearest to the validated number.
    """
    body = normalize_numbers_for_parsing(F.col("body"))
    document = F.from_json(body, collection.stored_schema).alias("_document")
    parsed_df = messages.select(document, *passthrough_cols).select(
        "_document.*", *passthrough_cols
    )
    return parsed_df.toDF(*collection.columns, *passthrough_cols)


@cache
def _document_violations(collection: Collection) -> Column:
    """Return an array column listing the violations of the document in ``_fields``.

    Cached because building the expression takes thousands of JVM calls.
    """
    fields = F.col("_fields")
    names = collection.stored_names
    violations = {
        names[field.name]: _violates_field_rules(fields[names[field.name]], field)
        for field in collection.fields
    }
    return F.when(fields.isNull(), F.array(F.lit(NOT_AN_OBJECT))).otherwise(
        all_true_names(violations)
    )


def _violates_field_rules(value: Column, field: Field) -> Column:
    violates_constraint = any_true(
        field_violations(field, cast_variant(value, field.data_type)).values()
    )
    return (
        F.when(value.isNull(), field.required)
        .when(F.is_variant_null(value), not field.accepts_null)
        .otherwise(~has_type(value, field.data_type) | violates_constraint)
    )
