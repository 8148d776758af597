"""Test catalog constraints, column defaults and ad hoc SQL."""

import shutil
from decimal import Decimal

import pytest

from reelbasket.model.catalog import TABLES, TITLE
from reelbasket.operators.constraints import conform_to_schema
from reelbasket.plans.ad_hoc import run_sql
from reelbasket.plans.cleaning import CLEANED_TABLES
from reelbasket.queries.catalog import check_stored_catalog
from tests.comparison import collect_sorted_rows
from tests.tables import frame, title_row, write_tables

INPUT_ROWS = {
    "person": [
        (1, "One", None, None),
        (1, "Uno", None, None),
        (2, "é" * 255, None, None),
    ]
    * 2
    + [(3, "x" * 256, None, None)],
    "title": [
        title_row(1),
        title_row(2),
        title_row(3, primary_title=None, is_adult=None),
    ],
    "rating": [
        (1, Decimal("10.0"), 0),
        (2, Decimal("10.1"), -1),
        (99, Decimal("0.0"), 1),
    ],
    "has_genre": [(1, "Drama"), (1, "Opera")],
    "directs": [(1, 2), (1, 2), (2, 2), (1, 1), (3, 3), (None, 2)],
}


def make_cleaned_tables(spark, rows):
    return {
        name: frame(spark, rows.get(name, []), TABLES[name].schema)
        for name in CLEANED_TABLES
    }


@pytest.fixture
def offered(spark):
    return make_cleaned_tables(spark, INPUT_ROWS)


def test_constraint_report_lists_satisfied_and_violated_constraints(spark, tmp_path):
    tables = {f"cat_{name}": rows for name, rows in INPUT_ROWS.items()}
    tables["cat_credit"] = [(*credit, "directs") for credit in INPUT_ROWS["directs"]]
    report = check_stored_catalog(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(
        report.filter("table_name IN ('directs', 'person')")
    ) == [
        ("directs", "foreign_key:nconst", 6, 0),
        ("directs", "foreign_key:tconst", 6, 0),
        ("directs", "not_null:nconst", 6, 0),
        ("directs", "not_null:tconst", 6, 1),
        ("directs", "primary_key:tconst,nconst", 6, 3),
        ("person", "max_length:primary_name", 7, 1),
        ("person", "not_null:nconst", 7, 0),
        ("person", "primary_key:nconst", 7, 6),
    ]
    assert ("rating", "foreign_key:tconst", 3, 1) in report.collect()
    primary_key_checks = report.filter("check_name LIKE 'primary_key:%'")
    assert sorted(row.table_name for row in primary_key_checks.collect()) == sorted(
        TABLES
    )


def test_defaults_apply_only_to_missing_columns(spark):
    fields = [
        field
        for field in TITLE.fields
        if field.name in ("tconst", "is_adult", "end_year")
    ]
    omitted_df = frame(spark, [(1,)], "tconst long")
    explicit_df = frame(spark, [(None, 2), (True, 3)], "is_adult boolean, tconst int")
    assert collect_sorted_rows(conform_to_schema(omitted_df, fields)) == [
        (1, False, None, True)
    ]
    assert collect_sorted_rows(conform_to_schema(explicit_df, fields)) == [
        (2, None, None, False),
        (3, True, None, True),
    ]


def test_run_sql_binds_named_parameters(spark, offered):
    statement = "SELECT count(*) FROM Has_Genre WHERE genre_name = :genre"
    assert collect_sorted_rows(
        run_sql(spark, offered, statement, {"genre": "Opera"})
    ) == [(1,)]
