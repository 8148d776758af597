"""Parse and inspect raw JSON without type coercion.

``from_json`` coerces ``1`` to the string "1" and cannot distinguish a null from a missing field.
Variants preserve both distinctions, so they are used for validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from reelbasket.functions.binding import let
from reelbasket.functions.json_numbers import normalize_numbers_for_comparison

_FIELD_MAP_TYPE = "map<string,variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEAL, _CORRUPT = "#seal", "#corrupt"


def parse_object(text: Column) -> Column:
    """Parse a single JSON object into a variant.

    Returns null for any other input, or if there are duplicate keys at any depth.
    """
    return let(normalize_numbers_for_comparison(text), _parse_single_object)


def parse_declared_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a single JSON object into a map of field name to variant.

    Returns null for any other input, or if the object has duplicate fields. Fields not listed in
    ``field_names`` may contain any well-formed JSON and may be omitted from the result. Numbers
    keep their type and compare exactly against bounds, but may lose precision.
    """
    return let(
        normalize_numbers_for_comparison(text),
        lambda normalized: F.coalesce(
            _parse_single_object(normalized, _FIELD_MAP_TYPE),
            _parse_selected_fields(normalized, field_names),
        ),
    )


def variant_to_map(value: Column) -> Column:
    """Convert a variant to a map of its fields, or null if it is not an object."""
    return F.try_variant_get(value, "$", _FIELD_MAP_TYPE)


def variant_to_array(value: Column) -> Column:
    """Convert a variant to an array of its elements, or null if it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def _parse_single_object(text: Column, as_type_named: str = "variant") -> Column:
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array with its hash as a sentinel. The input cannot contain its own hash.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        is_valid = (F.try_variant_get(pair, "$[1]", "long") == sentinel) & text.rlike(
            r"\A\s*\{"
        )
        return F.when(is_valid, F.try_variant_get(pair, "$[0]", as_type_named))

    return let(wrapped, unwrap)


def _parse_selected_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse only ``field_names``, since other fields may not be representable as variants."""
    sentinel = F.xxhash64(text)
    sentinel_json = F.concat(F.lit(f'{{"{_SEAL}":'), sentinel, F.lit("}"))
    wrapped = F.concat(
        F.lit('{"all":['),
        F.concat_ws(",", sentinel_json, text, sentinel_json),
        F.lit("]}"),
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    schema = f"all array<struct<`{_SEAL}`: long, {fields_ddl}>>, `{_CORRUPT}` string"
    keys = F.json_object_keys(text)

    def unwrap(parsed: Column) -> Column:
        header, document, trailer = (F.get(parsed["all"], i) for i in range(3))
        is_valid = (
            (header[_SEAL] == sentinel)
            & (trailer[_SEAL] == sentinel)
            & parsed[_CORRUPT].isNull()
        )
        field_map = F.map_from_arrays(
            F.lit(list(field_names)), F.array(*(document[name] for name in field_names))
        )
        return F.when(is_valid & (F.array_distinct(keys) == keys), field_map)

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
    return let(F.from_json(wrapped, schema, options), unwrap)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Only meaningful where :func:`has_type` is true."""
    return F.try_variant_get(value, "$", data_type.simpleString())


def has_type(value: Column, data_type: DataType) -> Column:
    """Return whether a variant matches ``data_type``. ``5.0`` is a double, not an integer."""
    variant_type = F.schema_of_variant(value)
    match data_type:
        case StringType():
            return variant_type == "STRING"
        case BooleanType():
            return variant_type == "BOOLEAN"
        case LongType():
            return variant_type == "BIGINT"
        case IntegerType():
            return (variant_type == "BIGINT") & cast_variant(
                value, data_type
            ).isNotNull()
        case DoubleType():
            return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
                "DECIMAL"
            )
        case ArrayType(elementType=element_type):
            elements = variant_to_array(value)
            all_match = F.forall(
                elements, lambda element: has_type(element, element_type)
            )
            return F.coalesce(all_match, F.lit(False))
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}.")
