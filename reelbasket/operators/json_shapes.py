"""Profiling of the field paths, value types and lengths in raw JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from reelbasket.functions.conditions import first_true_name
from reelbasket.functions.json_values import (
    cast_variant,
    variant_to_array,
    variant_to_map,
    has_type,
    parse_object,
)

_SCALARS = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "boolean": BooleanType(),
}


def profile_json_fields(
    messages: DataFrame, group_col: str, message_id_col: str
) -> DataFrame:
    """Count the values in each ``body``, at any depth, by ``field_path`` and ``value_type``.

    Paths start with ``$`` and append ``.name`` for each field and ``[]`` for each array.
    ``n_values`` counts the values, ``n_messages`` counts the messages containing them, and
    ``max_length`` is the maximum string or array length. A body that is not a single JSON object,
    or that has duplicate keys within an object, counts as one ``unreadable`` value.
    """
    value = F.col("value")
    value_type = first_true_name(
        {
            "unreadable": value.isNull(),
            "null": F.is_variant_null(value),
            "object": variant_to_map(value).isNotNull(),
            "array": variant_to_array(value).isNotNull(),
            **{
                name: has_type(value, data_type) for name, data_type in _SCALARS.items()
            },
            "double": F.lit(True),
        }
    )
    length = F.when(
        F.col("value_type") == "string", F.length(cast_variant(value, StringType()))
    ).when(F.col("value_type") == "array", F.size(variant_to_array(value)))
    profile_key = [group_col, "field_path", "value_type"]
    return (
        messages.select(
            group_col, message_id_col, F.inline(_flatten_json(F.col("body")))
        )
        .withColumn("value_type", value_type)
        .groupBy(*profile_key, message_id_col)
        .agg(F.count("*").alias("n_values"), F.max(length).alias("length"))
        .groupBy(profile_key)
        .agg(
            F.sum("n_values").alias("n_values"),
            F.count("*").alias("n_messages"),
            F.max("length").alias("max_length"),
        )
    )


def _flatten_json(body: Column) -> Column:
    """Flatten a document breadth-first into an array of (``field_path``, ``value``) structs."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("field_path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["field_path"]
        value = parent["value"]
        fields = F.transform(
            F.map_entries(variant_to_map(value)),
            lambda field: make_node(
                F.concat(path, F.lit("."), field["key"]), field["value"]
            ),
        )
        elements = F.transform(
            variant_to_array(value), lambda x: make_node(F.concat(path, F.lit("[]")), x)
        )
        return F.coalesce(fields, elements, F.array())

    def append_next_level(levels: Column, _bracket: Column) -> Column:
        last_level = F.element_at(levels, -1)
        extended_levels = F.concat(
            levels, F.array(F.flatten(F.transform(last_level, get_children)))
        )
        return F.when(F.size(last_level) > 0, extended_levels).otherwise(levels)

    root = F.array(F.array(make_node(F.lit("$"), parse_object(body))))
    levels = root.cast("array<array<struct<field_path: string, value: variant>>>")
    # The number of opening brackets is an upper bound on the nesting depth.
    opening_brackets = F.regexp_extract_all(
        F.coalesce(body, F.lit("")), F.lit(r"[\[{]"), 0
    )
    return F.flatten(F.aggregate(opening_brackets, levels, append_next_level))
