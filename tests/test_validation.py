"""Tests for document validation. All messages are synthetic and most are intentionally invalid."""

import json
from collections import defaultdict
from datetime import datetime

from reelbasket.model.documents import COLLECTIONS, FEED
from reelbasket.operators.validation import parse_documents, validate_messages
from reelbasket.plans.feeds import profile_feed_schema
from reelbasket.sources.collections import open_feed
from tests.comparison import assert_same_rows
from tests.tables import frame


def make_title_json(extra_fields: str) -> str:
    return f'{{"_id":1,"primaryTitle":"T","titleType":"movie","isAdult":false,{extra_fields}}}'


VALIDATION_CASES = [
    (
        "titles",
        make_title_json(
            '"endYear":null,"genres":["Opera"],"actors":[],"notes":{"isAdult":2}'
        ),
        [],
    ),
    (
        "titles",
        make_title_json('"originalTitle":null,"writers":null'),
        ["originalTitle", "writers"],
    ),
    (
        "titles",
        make_title_json('"actors":["1"],"directors":[1,null]'),
        ["actors", "directors"],
    ),
    (
        "titles",
        make_title_json('"genres":"Drama","producers":[1.0]'),
        ["genres", "producers"],
    ),
    (
        "titles",
        make_title_json('"startYear":2e3,"endYear":2147483648'),
        ["endYear", "startYear"],
    ),
    (
        "titles",
        make_title_json('"startYear":-2147483648,"actors":[9223372036854775807]'),
        [],
    ),
    (
        "titles",
        '{"_id":1,"PrimaryTitle":"T","titleType":"","isAdult":true}',
        ["primaryTitle"],
    ),
    (
        "titles",
        '{"_id":1,"primaryTitle":"T","titleType":5,"isAdult":0}',
        ["isAdult", "titleType"],
    ),
    ("persons", ' {\n"_id" : -0 }\n', []),
    ("persons", '{"_id":1,"primaryName":"' + "\\ud83c\\udfac" * 255 + '"}', []),
    ("persons", '{"_id":1,"primaryName":"' + "x" * 256 + '"}', ["primaryName"]),
    ("persons", '{"_id":9223372036854775808}', ["_id"]),
    ("persons", '{"_id":"1"}', ["_id"]),
    ("persons", "{}", ["_id"]),
    ("ratings", '{"_id":1,"averageRating":10,"numVotes":0}', []),
    ("ratings", '{"_id":1,"averageRating":1e1,"numVotes":2147483647}', []),
    (
        "ratings",
        '{"_id":1,"averageRating":10.01,"numVotes":-1}',
        ["averageRating", "numVotes"],
    ),
    (
        "ratings",
        '{"_id":1,"averageRating":1e999,"numVotes":5.0}',
        ["averageRating", "numVotes"],
    ),
    (
        "ratings",
        '{"_id":1,"averageRating":"7","numVotes":true}',
        ["averageRating", "numVotes"],
    ),
    ("persons", '{"_id":1,"x":' + "9" * 1_200 + ',"y":[0.' + "1" * 1_200 + "]}", []),
    ("persons", '{"_id":1,"birthYear":' + "9" * 1_200 + "}", ["birthYear"]),
    ("persons", '{"_id":1,"deathYear":null,"x":{"y":1,"y":2}}', []),
    (
        "persons",
        '{"_id":1.0,"primaryName":null,"x":[{"y":1,"y":2}]}',
        ["_id", "primaryName"],
    ),
    (
        "titles",
        make_title_json(f'"originalTitle":"\\"{"9" * 500}","x":{"9" * 1_200}'),
        ["originalTitle"],
    ),
    ("Persons", '{"_id":1}', ["#collection"]),
    (None, "not json", ["#collection"]),
]

INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        "null",
        "7",
        '"{}"',
        '[{"_id":1}]',
        '{"_id":1',
        '{"_id":1,}',
        "{'_id':1}",
    ),
    *(
        '{"_id":01}',
        '{"_id":1,"x":NaN}',
        '{"_id":1,"x":1,"x":1}',
        '{"_id":1,"\\u005fid":1}',
    ),
    *('{"_id":1} x', '{"_id":1}{"_id":2}', '{"_id":1},2', '{"_id":1}]', '{"_id":1},0]'),
    *('{"_id":1},{"_id":2}', '{"_id":1}],"all":[{"_id":2}', '{"_id":1,"x":"raw\ttab"}'),
]


def test_validation_errors_identify_invalid_fields(spark):
    cases = [
        *VALIDATION_CASES,
        *(("persons", body, ["#json"]) for body in INVALID_JSON_OBJECTS),
    ]
    messages = frame(
        spark, [case[:2] for case in cases], "collection_name string, body string"
    )
    results = validate_messages(messages, COLLECTIONS).collect()
    assert_same_rows(
        [(row.collection_name, row.body, row.faults) for row in results], cases
    )
    assert all(
        row.is_valid == (not row.faults) == (row.document_id is not None)
        for row in results
    )


def test_parsing_valid_document_ignores_unknown_fields(spark):
    body = '{"x":' + "9" * 1_200 + ',"y":{"z":1,"z":2},"_id":7,"birthYear":1950}'
    parsed_df = parse_documents(
        frame(spark, [(body,)], "body string"), COLLECTIONS["persons"]
    )
    assert parsed_df.collect() == [(7, None, 1950, None)]


def reference_flatten_value(path, value):
    """Recursively yield (path, type, length) for a JSON value and all nested values."""
    if isinstance(value, dict):
        yield path, "object", None
        for name, field in value.items():
            yield from reference_flatten_value(f"{path}.{name}", field)
    elif isinstance(value, list):
        yield path, "array", len(value)
        for element in value:
            yield from reference_flatten_value(f"{path}[]", element)
    elif isinstance(value, str):
        yield path, "string", len(value)
    elif type(value) is int and -(2**63) <= value < 2**63:
        yield path, "int" if -(2**31) <= value < 2**31 else "long", None
    else:
        yield path, {bool: "boolean", type(None): "null"}.get(
            type(value), "double"
        ), None


def reference_flatten_document(body):
    def reject_duplicate_keys(fields):
        if len(dict(fields)) < len(fields):
            raise ValueError("a name is repeated")
        return dict(fields)

    try:
        document = json.loads(
            body or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        document = None
    if isinstance(document, dict):
        return reference_flatten_value("$", document)
    return [("$", "unreadable", None)]


def test_schema_profile_matches_reference_implementation(spark, awkward_dir):
    nested = '{"a":[[1,-0,2147483648,1e0,1.0,[]],{"b.c":{"":[null,"\\u00e9🎬","[1]"]}}],"d":{}}'
    bodies = [nested, *(body for _, body, _ in VALIDATION_CASES), *INVALID_JSON_OBJECTS]
    rows = [
        (-100 - n, "titles", None, datetime(2026, 1, 1), body)
        for n, body in enumerate(bodies)
    ]
    feed = open_feed(spark, awkward_dir).union(frame(spark, rows, FEED.schema))
    occurrences = defaultdict(list)
    for message in set(feed.collect()):
        collection = (
            message.collection_name
            if message.collection_name in COLLECTIONS
            else "other"
        )
        for path, value_type, length in reference_flatten_document(message.body):
            occurrences[collection, path, value_type].append((message.feed_id, length))
    expected = [
        (
            *group_key,
            len(values),
            len(dict(values)),
            max({length for _, length in values}),
        )
        for group_key, values in occurrences.items()
    ]
    assert_same_rows(profile_feed_schema(feed).collect(), expected)
