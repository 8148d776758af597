"""Test document collection writes, resumable migration and incremental updates."""

import json
from pathlib import Path

import pytest

from reelbasket.model.documents import BATCH_SIZE, TITLES
from reelbasket.plans.feeds import insert_documents, read_upserted, upsert_documents
from reelbasket.plans.migration import (
    JSON_EXPORT,
    migrate_changed_titles,
    migrate_collections,
    stale_titles,
)
from reelbasket.plans.resumable_migration import (
    RUN_COLUMN,
    migrate_pending_titles,
    migrated_titles,
)
from reelbasket.queries.documents import resume_migration
from reelbasket.queries.documents_sql import TITLE_DOCUMENTS
from reelbasket.sources import files
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.collections import StoredCollection, open_collections, open_feed
from tests.comparison import assert_matches_sql, data_dir, collect_sorted_rows
from tests.tables import (
    get_file_row_counts,
    get_file_mtimes,
    frame,
    title_row,
    write_tables,
)


def catalog_with_titles(spark, directory, ids):
    return open_catalog(
        spark, write_tables(directory, {"cat_title": map(title_row, ids)})
    )


def test_collections_are_stored_in_bounded_batches_and_exported_with_nulls(
    spark, tmp_path
):
    titles = [
        *map(title_row, range(2 * BATCH_SIZE + 1)),
        title_row(-1, title_type="x" * 51),
    ]
    catalog = open_catalog(spark, write_tables(tmp_path / "in", {"cat_title": titles}))
    for _ in range(2):
        release = migrate_collections(spark, catalog, str(tmp_path / "out"), ["titles"])

    n_valid = len(titles) - 1
    assert release.report["collections"]["titles"] == {
        "n_read": len(titles),
        "n_rejected": 1,
        "n_prepared": n_valid,
        "n_stored": n_valid,
    }
    assert open_collections(spark, str(tmp_path / "out"))["titles"].count() == n_valid
    assert max(get_file_row_counts(release.path("titles"))) <= BATCH_SIZE
    assert spark.read.parquet(release.path("titles")).columns[:2] == [
        "_id",
        "titleType",
    ]
    rejected_df = spark.read.parquet(release.quarantine_path("titles"))
    assert collect_sorted_rows(rejected_df.select("tconst", "reasons")) == [
        (-1, ["max_length:title_type"])
    ]

    export_path = min(Path(release.path(JSON_EXPORT)).glob("part-*"))
    document = json.loads(export_path.read_text(encoding="utf-8").splitlines()[0])
    assert list(document) == list(TITLES.stored_names.values())
    assert (document["endYear"], document["actors"]) == (None, [])


def test_stale_titles_reports_changed_fields(spark, tmp_path):
    catalog = catalog_with_titles(spark, tmp_path, [1, 2, 3])
    stored_rows = [
        (*title_row(1), None, [None], [], [], []),
        (*title_row(2, end_year=2001), ["War"], [], [], [], []),
        (*title_row(4), [], [], [], [], []),
    ]
    assert collect_sorted_rows(
        stale_titles(catalog, frame(spark, stored_rows, TITLES.schema))
    ) == [
        (2, "changed", ["end_year", "genres"]),
        (3, "missing", []),
        (4, "unexpected", []),
    ]


def test_incremental_update_writes_only_changed_documents(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_catalog = catalog_with_titles(spark, tmp_path / "0", range(50))
    migrate_collections(spark, initial_catalog, output_dir, ["titles"])

    def run_update(version, titles):
        catalog = open_catalog(
            spark, write_tables(tmp_path / version, {"cat_title": titles})
        )
        collection = StoredCollection.find(spark, output_dir, "titles")
        release = migrate_changed_titles(
            spark, catalog, collection, output_dir, fold_after=3
        )
        expected = [(*title, [], [], [], [], []) for title in titles if title[1]]
        assert (
            collect_sorted_rows(open_collections(spark, output_dir)["titles"])
            == expected
        )
        counts = (
            release.report[name]
            for name in ("inserted", "rebuilt", "deleted", "n_stored")
        )
        return *counts, sum(get_file_row_counts(release.path("titles_changes")))

    updated_titles = [title_row(1, title_type=None), title_row(2, end_year=0)]
    updated_titles += map(title_row, range(3, 51))
    assert run_update("1", updated_titles) == (1, 1, 2, 49, 4)
    assert run_update("2", updated_titles) == (0, 0, 0, 49, 0)
    assert run_update("3", [*map(title_row, range(50))]) == (2, 1, 1, 50, 4)
    assert run_update("4", updated_titles) == (1, 1, 2, 49, 4)
    assert not StoredCollection.find(spark, output_dir, "titles").changes


def test_resumed_migration_writes_each_document_exactly_once(spark):
    stored_df = resume_migration(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(stored_df.select(RUN_COLUMN).distinct()) == [(1,), (2,)]
    array_sizes_sql = f"""
        SELECT tconst, CAST(len(genres) AS INTEGER) AS n_genres,
               CAST(len(actors || directors || producers || writers) AS INTEGER) AS n_credits
        FROM ({TITLE_DOCUMENTS})
    """
    assert_matches_sql(stored_df.drop(RUN_COLUMN), array_sizes_sql, data_dir("sf0.01"))


@pytest.mark.parametrize("ids", [(1, 2), (2**63 - 2, 2**63 - 1)])
def test_two_documents_are_migrated_in_two_waves(spark, tmp_path, ids):
    catalog = catalog_with_titles(spark, tmp_path / "in", ids)
    output_dir = str(tmp_path / "out")
    wave_counts = [
        migrate_pending_titles(spark, catalog, output_dir, stop_after=1)
        for _ in range(3)
    ]
    assert wave_counts == [1, 1, 0]
    stored_df = migrated_titles(spark, output_dir).select("tconst", RUN_COLUMN)
    assert collect_sorted_rows(stored_df) == [(ids[0], 1), (ids[1], 2)]


def test_uncommitted_wave_is_not_visible_to_readers(spark, awkward_dir, tmp_path):
    catalog = open_catalog(spark, awkward_dir)
    output_dir = str(tmp_path)
    migrate_pending_titles(spark, catalog, output_dir, n_waves=3, stop_after=1)
    initial_mtimes = get_file_mtimes(tmp_path / "titles")
    n_stored = migrated_titles(spark, output_dir).count()
    create_file = files.create_file

    def fail_on_titles(session, path, text=""):
        if "/titles/" in path:
            raise OSError("the storage went away")
        create_file(session, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_file", fail_on_titles)
        migrate_pending_titles(spark, catalog, output_dir, n_waves=2)
    assert (
        sum(get_file_row_counts(f"{output_dir}/titles"))
        > n_stored
        == migrated_titles(spark, output_dir).count()
    )

    migrate_pending_titles(spark, catalog, output_dir, n_waves=2)
    stored_df = migrated_titles(spark, output_dir)
    assert_matches_sql(stored_df.drop(RUN_COLUMN), TITLE_DOCUMENTS, awkward_dir)
    assert_matches_sql(
        open_collections(spark, output_dir)["titles"], TITLE_DOCUMENTS, awkward_dir
    )
    final_mtimes = get_file_mtimes(tmp_path)
    assert all(
        final_mtimes[path] == initial_mtimes[path]
        for path in initial_mtimes
        if "part-" in path.name
    )
    assert migrate_pending_titles(spark, catalog, output_dir) == 0
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_feed_insert_is_idempotent(spark, awkward_dir, tmp_path):
    feed = open_feed(spark, awkward_dir)
    output_dir = str(tmp_path)
    before = {
        name: collect_sorted_rows(df)
        for name, df in open_collections(spark, awkward_dir).items()
    }
    first = insert_documents(
        spark, open_collections(spark, awkward_dir), feed, output_dir
    )
    second = insert_documents(
        spark, open_collections(spark, output_dir), feed, output_dir
    )
    after = {
        name: collect_sorted_rows(df)
        for name, df in open_collections(spark, output_dir).items()
    }

    n_added = sum(len(after[name]) - len(before[name]) for name in after)
    assert n_added == first.report["inserted"] > 0
    assert second.report["inserted"] == 0
    for name, documents in after.items():
        by_id = {document[0]: document for document in documents}
        assert len(by_id) == len(documents)
        assert all(by_id[document[0]] == document for document in before[name])
    rejected_counts = (
        spark.read.parquet(first.quarantine_path("doc_feed")).groupBy("outcome").count()
    )
    assert collect_sorted_rows(rejected_counts) == [
        (name, first.report[name]) for name in ("duplicate", "invalid")
    ]


def test_feed_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    feed, results = open_feed(spark, awkward_dir), []
    for input_dir in (awkward_dir, str(tmp_path)):
        stored_df = open_collections(spark, input_dir)["titles"]
        release = upsert_documents(spark, stored_df, TITLES, feed, str(tmp_path))
        results.append(collect_sorted_rows(read_upserted(spark, release, TITLES)))
    assert results[0] == results[1]
