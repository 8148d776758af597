"""Tests for publishing the catalog as named tables that downstream SQL can read and append to."""

from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from reelbasket.model.catalog import TABLES
from reelbasket.plans.publishing import attach_tables, named_catalog, publish_tables
from reelbasket.queries.catalog import publish_named_tables
from reelbasket.queries.catalog_sql import PUBLISHED_COLUMNS
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.named_tables import UnownedTableError, NamedTables
from tests.comparison import connect_duckdb, data_dir, sort_rows, collect_sorted_rows
from tests.tables import get_file_mtimes, title_row, write_tables


@pytest.fixture
def target(spark):
    return NamedTables(spark, f"films_{uuid4().hex}")


def publish(target, folder, titles):
    source_dir = write_tables(folder / uuid4().hex, {"cat_title": titles})
    return publish_tables(
        open_catalog(target.spark, source_dir), target, str(folder / "out")
    )


def test_published_schemas_and_statistics_match_sql(
    spark, target, awkward_dir, empty_dir
):
    for folder in (data_dir("sf0.01"), awkward_dir, empty_dir):
        metadata_df = publish_named_tables(spark, folder, target.database)
        with connect_duckdb(folder) as connection:
            exact = connection.sql(PUBLISHED_COLUMNS)
            assert metadata_df.columns == exact.columns
            expected = sort_rows(exact.fetchall())
        assert collect_sorted_rows(metadata_df) == [
            (*column, pytest.approx(n_distinct, rel=0.2, abs=2))
            for *column, n_distinct in expected
        ]
        assert len(expected) == 26


def test_downstream_sql_reads_and_appends_with_constraints_enforced(
    spark, target, tmp_path
):
    overlong_row = title_row(2, title_type="x" * 50 + " ")
    titles = [
        title_row(1),
        title_row(1),
        overlong_row,
        overlong_row,
        title_row(3, title_type="🎬" * 50),
    ]
    release = publish(target, tmp_path, titles)
    name = target.name("title")
    rejected_df = spark.read.parquet(release.quarantine_path("title")).select(
        "tconst", "reasons"
    )
    assert collect_sorted_rows(rejected_df) == [(2, ["max_length:title_type"])]

    new_session = spark.newSession()
    assert {
        table.name for table in new_session.catalog.listTables(target.database)
    } == set(TABLES)
    assert (
        "rowCount=2" in new_session.sql(f"EXPLAIN COST SELECT * FROM {name}").first()[0]
    )
    insert_sql = f"INSERT INTO {name} (tconst, title_type, primary_title) VALUES (4, :kind, 'New')"
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        new_session.sql(insert_sql, args={"kind": "x" * 51})
    new_session.sql(insert_sql, args={"kind": "short"})
    expected = [(1, False), (3, False), (4, False)]
    assert (
        collect_sorted_rows(new_session.table(name).select("tconst", "is_adult"))
        == expected
    )

    other_target = NamedTables(new_session, f"{target.database}_again")
    attach_tables(other_target, str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            named_catalog(other_target)["title"].select("tconst", "is_adult")
        )
        == expected
    )
    assert collect_sorted_rows(
        other_target.describe(["title"]).select("n_rows").distinct()
    ) == [(3,)]


def test_rerun_replaces_tables_without_deleting_files(spark, target, tmp_path):
    first_release = publish(target, tmp_path, [title_row(1)])
    mtimes_before = get_file_mtimes(first_release.folder)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        publish_tables(
            open_catalog(spark, str(tmp_path / "none")), target, str(tmp_path / "out")
        )
    assert collect_sorted_rows(spark.table(target.name("title"))) == [title_row(1)]
    publish(target, tmp_path, [title_row(2), title_row(3)])
    assert collect_sorted_rows(spark.table(target.name("title"))) == [
        title_row(2),
        title_row(3),
    ]
    assert get_file_mtimes(first_release.folder) == mtimes_before


def test_publish_does_not_overwrite_unowned_table(spark, target, tmp_path):
    spark.sql(f"CREATE DATABASE {target.database}")
    spark.range(3).write.saveAsTable(target.name("rating"))
    with pytest.raises(UnownedTableError, match="rating"):
        publish(target, tmp_path, [])
    assert spark.table(target.name("rating")).count() == 3
    assert not spark.catalog.tableExists(target.name("title"))


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        NamedTables(spark, "films`; DROP")
