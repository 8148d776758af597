"""End-to-end pipeline tests, from raw text files to rules, with hand-computed expected results."""

from pathlib import Path

import pytest

from reelbasket.plans import end_to_end
from reelbasket.plans.cleaning import clean_dump, describe_cleaned, open_cleaned
from reelbasket.plans.end_to_end import run_phases
from reelbasket.plans.mining import read_rules
from reelbasket.sources.collections import open_collections
from reelbasket.sources.dump import open_dump
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import get_file_mtimes, write_tables


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("phases"))


@pytest.fixture(scope="module")
def releases(spark, small_dump_dir, output_dir):
    return run_phases(spark, small_dump_dir, output_dir)


def test_cleaning_reports_orphans_and_domains(releases):
    report = releases["cleaned"].report
    assert report["tables"]["directs"] == {
        "before_orphan_filter": 8,
        "after_orphan_filter": 7,
    }
    assert report["tables"]["writes"] == {
        "before_orphan_filter": 3,
        "after_orphan_filter": 2,
    }
    assert report["tables"]["person"] == {"unreadable": 1, "rows": 6}
    assert (report["domains"]["n_adult_flags"], report["domains"]["n_genres"]) == (2, 5)


def test_cleaning_reports_all_domain_values_and_reruns_when_dump_changes(
    spark, tmp_path
):
    for n_titles in (150, 300):
        titles = [
            (str(n), "movie", "T", "T", "0", "", "", "", f"G{n}")
            for n in range(n_titles)
        ]
        dump_dir = write_tables(tmp_path / "dump", {"title_basics": titles})
        report = run_phases(spark, dump_dir, f"{tmp_path}/out", through="cleaned")[
            "cleaned"
        ].report
        genres = spark.read.parquet(report["domains"]["path"]).filter(
            "column_name = 'genres'"
        )
        assert report["domains"]["n_genres"] == genres.count() == n_titles


def test_cleaning_quarantines_rows_with_rejection_reasons(spark, releases):
    def read_quarantine(table):
        return collect_sorted_rows(
            spark.read.parquet(releases["cleaned"].quarantine_path(table))
        )

    assert read_quarantine("person") == [
        (
            "nm0000007",
            "Cy Late",
            "c. 1900",
            "\\N",
            "actor",
            "\\N",
            ["unreadable:birth_year"],
        )
    ]
    assert read_quarantine("directs") == [(99, 1, ["unknown_title"])]
    assert read_quarantine("writes") == [(3, 99, ["unknown_person"])]


def test_cleaned_files_are_unquoted_tsv_with_header(releases):
    (file,) = Path(releases["cleaned"].path("title")).glob("part-*")
    header, *lines = file.read_text(encoding="utf-8").splitlines()
    assert header.split("\t")[:2] == ["tconst", "title_type"]
    assert '3\ttvEpisode\t"Open Quote\t"Open Quote\t0\t2019\t\\N\t\\N' in lines


def test_load_purges_adult_titles_and_dependent_rows(releases):
    tables = releases["catalog"].report["tables"]
    assert {
        name: (counts["n_purged"], counts["n_stored"])
        for name, counts in tables.items()
    } == {
        "person": (0, 6),
        "title": (1, 4),
        "genre": (0, 28),
        "rating": (1, 3),
        "has_genre": (1, 6),
        "acts_in": (1, 1),
        "directs": (1, 6),
        "produces": (0, 1),
        "writes": (0, 2),
    }


def test_documents_embed_child_rows(spark, releases):
    collections = open_collections(spark, releases["collections"].folder)
    array_columns = ("genres", "actors", "directors", "producers", "writers")
    assert collect_sorted_rows(
        collections["titles"].select("tconst", *array_columns)
    ) == [
        (1, ["Drama", "Romance"], [5], [1, 2], [6], [2]),
        (2, ["Comedy", "Drama", "Romance"], [], [1, 3, 4], [], [2]),
        (3, ["Reality-TV"], [], [2], [], []),
        (4, [], [], [], [], []),
    ]
    names = dict(
        collect_sorted_rows(collections["persons"].select("nconst", "primary_name"))
    )
    assert (names[4], names[6]) == (None, "NA")


def test_tables_and_documents_produce_same_genre_rules(spark, releases):
    rules = collect_sorted_rows(read_rules(spark, releases["rules"]))
    table_rules = [rule for job, *rule in rules if job == "genre_rules_tables"]
    assert_same_rows(
        [rule for job, *rule in rules if job == "genre_rules_documents"], table_rules
    )
    assert [["Comedy"], ["Drama", "Romance"], 1 / 3, 1.0, 1.5] in table_rules
    assert len(table_rules) == 12


def test_rerunning_completed_pipeline_is_noop(
    spark, small_dump_dir, output_dir, releases
):
    mtimes_before = get_file_mtimes(output_dir)
    assert run_phases(spark, small_dump_dir, output_dir) == releases
    assert get_file_mtimes(output_dir) == mtimes_before


def test_restart_skips_completed_phases(spark, small_dump_dir, empty_dir, tmp_path):
    def raise_storage_error(*args, **kwargs):
        raise OSError("the storage went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(end_to_end, "load_catalog", raise_storage_error)
        run_phases(spark, small_dump_dir, str(tmp_path))
    cleaned_mtimes = get_file_mtimes(tmp_path / "cleaned")
    resumed = run_phases(spark, small_dump_dir, str(tmp_path), through="catalog")
    assert get_file_mtimes(tmp_path / "cleaned") == cleaned_mtimes
    assert resumed["catalog"].report["tables"]["title"]["n_stored"] == 4

    empty_dump_releases = run_phases(spark, empty_dir, str(tmp_path), through="catalog")
    assert empty_dump_releases["catalog"].report["tables"]["title"]["n_stored"] == 0


def test_rerunning_cleaning_overwrites_outputs(
    spark, small_dump_dir, empty_dir, tmp_path
):
    for dump_dir in (small_dump_dir, empty_dir):
        clean_dump(spark, dump_dir, str(tmp_path))
    table_stats = describe_cleaned(spark, open_cleaned(spark, str(tmp_path))).collect()
    assert [row.n_rows for row in table_stats] == [0] * 8


def test_missing_raw_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"title\.crew\.tsv"):
        open_dump(spark, str(tmp_path))["title_crew"]
