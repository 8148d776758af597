"""Tests that lookups by ID return the correct documents and scan few extra rows."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelbasket.model.documents import PERSONS, TITLES
from reelbasket.operators.key_filters import KeyFilter
from reelbasket.plans.documents import referenced_people
from reelbasket.plans.lookups import REQUEST_SCHEMA, fetch_documents, store_by_id
from reelbasket.queries.documents import fetch_documents_by_id
from reelbasket.sources import id_order
from reelbasket.sources.collections import (
    TOMBSTONE_COLUMN,
    StoredCollection,
    open_collections,
)
from reelbasket.sources.releases import new_release
from tests.comparison import collect_sorted_rows
from tests.plans import measured_work
from tests.tables import frame, title_row

N_PEOPLE = 400_000
SCATTERED_IDS = [3 * n for n in range(7, N_PEOPLE, N_PEOPLE // 10)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a persons collection from unsorted rows whose IDs are multiples of three."""
    nconst = (F.col("id") * 7_919 % N_PEOPLE * 3).alias("nconst")
    people_df = spark.range(N_PEOPLE).select(
        nconst, nconst.cast("string").alias("primary_name")
    )
    folder = str(tmp_path_factory.mktemp("store"))
    store_by_id(
        spark, {"persons": people_df.to(PERSONS.schema)}, folder, per_file=20_000
    )
    return folder


def keys(spark, values):
    return KeyFilter(frame(spark, [(value,) for value in values], "key long"), "key")


def test_point_lookups_scan_small_fraction_of_rows(spark, store):
    requests = [
        ("persons", n) for n in (*SCATTERED_IDS, SCATTERED_IDS[0], 1, -5, None)
    ] + [("films", 21)]
    with measured_work(spark) as metrics:
        result = fetch_documents(spark, store, frame(spark, requests, REQUEST_SCHEMA))
    assert metrics.rows_read < 0.03 * N_PEOPLE
    assert (result.n_found, result.n_missing) == (10, 4)
    found_df = result.answers.filter("is_found").select(
        "document_id", "primary_name", "n_requests"
    )
    assert collect_sorted_rows(found_df) == [
        (n, str(n), 1 + (n == SCATTERED_IDS[0])) for n in SCATTERED_IDS
    ]


def test_fetch_prunes_files_by_id_range(spark, store):
    persons = StoredCollection.find(spark, store, "persons")
    for ids, n_files in (([0, 3, 3 * N_PEOPLE - 3], 2), ([-1, 2**63 - 1], 0), ([], 0)):
        assert len(persons.fetch(spark, keys(spark, ids)).inputFiles()) == n_files
    assert open_collections(spark, store)["persons"].count() == N_PEOPLE


def test_referenced_people_lookup_avoids_full_scan(spark, store):
    rows = [
        (*title_row(n), [], [], [*SCATTERED_IDS[:n], None, 1], [], []) for n in (2, 4)
    ]
    titles_df = frame(spark, rows, TITLES.schema)
    persons = StoredCollection.find(spark, store, "persons")
    with measured_work(spark) as metrics:
        actual = collect_sorted_rows(referenced_people(titles_df, persons, "directors"))
    assert actual == [
        (n, str(n), n_titles) for n, n_titles in zip(SCATTERED_IDS, (2, 2, 1, 1))
    ]
    assert metrics.rows_read < 0.02 * N_PEOPLE


def test_many_clustered_ids_scan_small_fraction_of_rows(shuffling_spark, store):
    ids = [
        start + offset for start in (0, 600_000, 1_050_000) for offset in range(6_000)
    ]
    persons = StoredCollection.find(shuffling_spark, store, "persons")
    documents_df = persons.fetch(shuffling_spark, keys(shuffling_spark, ids))
    with measured_work(shuffling_spark) as metrics:
        assert collect_sorted_rows(documents_df.select("nconst")) == [
            (n,) for n in ids[::3]
        ]
    assert metrics.rows_read < 0.1 * N_PEOPLE


def test_scattered_ids_read_only_matching_parquet_pages(spark, tmp_path, monkeypatch):
    page_rows, n_people = 100, 200_000
    monkeypatch.setitem(
        id_order._POINT_LOOKUP_OPTIONS, "parquet.page.row.count.limit", page_rows
    )
    people_df = spark.range(n_people).toDF("nconst").to(PERSONS.schema)
    store_by_id(spark, {"persons": people_df}, str(tmp_path), per_file=20_000)
    ids = sorted(Random(3).sample(range(n_people), 300))
    persons = StoredCollection.find(spark, str(tmp_path), "persons")
    documents_df = persons.fetch(spark, keys(spark, ids))
    with measured_work(spark) as metrics:
        assert collect_sorted_rows(documents_df.select("nconst")) == [(n,) for n in ids]
    assert metrics.rows_read <= len(ids) * (page_rows + 1)


@pytest.mark.parametrize("n_spans", [0, 1, 65, 900, 4_000])
def test_scan_count_is_bounded_and_one_scan_covers_all_spans_per_file(n_spans):
    rng = Random(n_spans)
    endpoints = sorted(rng.sample(range(10**6), 2 * n_spans))
    spans = list(zip(endpoints[::2], endpoints[1::2]))
    file_boundaries = sorted([*rng.sample(range(10**6), 20), *range(500_000, 500_300)])
    file_ranges = [
        Row(file_name=a, first_id=a, last_id=b - 1)
        for a, b in pairwise(file_boundaries)
    ]
    scans = id_order._plan_scans(rng.sample(file_ranges, len(file_ranges)), spans)
    assert len(scans) <= 2 * id_order._FULL_SCANS + 1
    for name, first_id, last_id in file_ranges:
        overlap_indices = [
            i
            for i, (low, high) in enumerate(spans)
            if low <= last_id and high >= first_id
        ]
        file_scans = [scan for scan in scans if name in scan.file_names]
        assert len(file_scans) == bool(overlap_indices)
        assert all(
            file_scans[0].first_span <= i < file_scans[0].end_span
            for i in overlap_indices
        )


def test_fetch_reflects_later_updates_and_deletes(spark, store, tmp_path):
    rows = [(3, "Renamed", None, None), (4, "New", None, None), (6, None, None, None)]
    changes_df = frame(spark, rows, PERSONS.schema).withColumn(
        TOMBSTONE_COLUMN, F.col("nconst") == 6
    )
    with new_release(spark, str(tmp_path), "test") as release:
        persons = StoredCollection.find(spark, store, "persons")
        persons.with_changes(release, changes_df).publish(spark, release)
    requests_df = frame(spark, [("persons", n) for n in (0, 3, 6)], REQUEST_SCHEMA)
    results_df = fetch_documents(spark, str(tmp_path), requests_df).answers
    assert collect_sorted_rows(
        results_df.select("document_id", "is_found", "primary_name")
    ) == [
        (0, True, "0"),
        (3, True, "Renamed"),
        (6, False, None),
    ]


@pytest.mark.parametrize("n_keys", [1, 70, 5_000])
def test_key_filter_matches_semi_join_and_prefilter_has_few_false_positives(
    shuffling_spark, n_keys
):
    rng = Random(n_keys)
    extremes = [-(2**63), 2**63 - 1]
    values = [*extremes, *rng.sample(range(-(10**6), 10**6), 50_000)]
    df = frame(shuffling_spark, [(value,) for value in (*values, None)], "id long")
    key_filter = keys(shuffling_spark, [*values[:n_keys], values[0], None])
    assert collect_sorted_rows(key_filter.matching(df, "id")) == [
        (value,) for value in sorted(values[:n_keys])
    ]
    assert key_filter.likely(df, "id").count() < n_keys + 0.02 * len(values)


def test_feed_lookup_reports_found_and_missing_counts(spark, awkward_dir, reports):
    found_flags = [
        row.is_found for row in fetch_documents_by_id(spark, awkward_dir).collect()
    ]
    (report,) = reports("fetch_offered")
    assert (report["found"], report["missing"]) == (
        found_flags.count(True),
        found_flags.count(False),
    )
    assert min(report.values()) > 0
