"""Tests for references, encodings and rules on synthetic catalogs with hand-computed results."""

import pytest

from reelbasket.queries import collaboration, documents, genres, teams
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import title_row, write_tables

NAMES = {1: "Ann", 2: "Ann", 3: None, 4: "", 5: "Émile", 6: "Zoe"}
BOTH_GENRES = ["Drama", "War"]


@pytest.fixture(scope="module")
def people(tmp_path_factory):
    """Catalog with duplicate, null and empty names. People 8 and 9 and title 99 do not exist."""
    producers = {1: [1, 2, 5], 2: [4, 1], 3: [3], 99: [6]}
    tables = {
        "cat_person": [(nconst, name, None, None) for nconst, name in NAMES.items()],
        "cat_title": map(title_row, range(1, 5)),
        "cat_has_genre": [(1, "Film-Noir"), (1, "Drama"), (2, "drama"), (99, "War")],
        "cat_credit": [
            *(
                (title, person, "produces")
                for title, crew in producers.items()
                for person in crew
            ),
            *((1, person, "directs") for person in (1, 2)),
        ],
        "title_docs": [
            (*title_row(1), [], [5, 6, 1, 2, 9, 9, None], [1, 1, 3], None, [4]),
            (*title_row(2, is_adult=True), [], [], [1, 8], [1], [9]),
            (*title_row(3), None, None, None, None, None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("people"), tables)


@pytest.fixture(scope="module")
def soloists(tmp_path_factory):
    """Catalog where C reaches 500 titles only if solo-directed titles count, and D has 499."""
    crews = ["AB"] * 500 + ["AC"] * 300 + ["C"] * 200 + ["D"] * 499
    tables = {
        "cat_title": map(title_row, range(len(crews))),
        "cat_person": [(ord(name), name, None, None) for name in "ABCD"],
        "cat_credit": [
            (n, ord(name), "directs") for n, crew in enumerate(crews) for name in crew
        ],
    }
    return write_tables(tmp_path_factory.mktemp("soloists"), tables)


@pytest.fixture(scope="module")
def decades(tmp_path_factory):
    """Catalog where person 7 directs the first ten titles and person 8 the next six."""
    titles = [
        *[("movie", 1990, BOTH_GENRES)] * 5,
        *[("movie", 1999, ["Drama"])] * 5,
        *[("movie", 1999, ["Comedy"])] * 2,
        *[("movie", 2000, BOTH_GENRES)] * 4,
        *[("movie", None, BOTH_GENRES)] * 5,
        *[("short", 1990, BOTH_GENRES)] * 5,
        *[("short", 1990, ["Drama"])] * 6,
    ]
    tables = {
        "cat_title": [
            title_row(n, title_type=title_type, start_year=year)
            for n, (title_type, year, _) in enumerate(titles)
        ],
        "cat_has_genre": [
            (n, genre)
            for n, (*_, title_genres) in enumerate(titles)
            for genre in title_genres
        ],
        "cat_credit": [(n, 7 if n < 10 else 8, "directs") for n in range(16)],
    }
    return write_tables(tmp_path_factory.mktemp("decades"), tables)


def test_dangling_person_references_are_counted_per_list(spark, people):
    assert collect_sorted_rows(documents.check_document_references(spark, people)) == [
        (1, "actors", 9, 2),
        (2, "directors", 8, 1),
        (2, "writers", 9, 1),
    ]


def test_duplicate_director_reference_counts_title_once(spark, people):
    directors_df = documents.lookup_referenced_directors(spark, people)
    assert collect_sorted_rows(directors_df) == [(1, "Ann", 2), (3, None, 1)]


def test_resolved_names_are_deduplicated_and_sorted_by_code_point(spark, people):
    assert collect_sorted_rows(documents.resolve_credit_names(spark, people)) == [
        (1, ["Ann", "Zoe", "Émile"], ["Ann"], [], []),
        (2, [], ["Ann"], ["Ann"], []),
        (3, [], [], [], []),
    ]


def test_bridge_rows_are_deduplicated_and_exclude_unknown_people(spark, people):
    assert_same_rows(
        documents.documents_to_bridges(spark, people).collect(),
        [
            *((1, person, "acts_in") for person in (1, 2, 5, 6)),
            *((1, person, "directs") for person in (1, 3)),
            (1, 4, "writes"),
            (2, 1, "directs"),
            (2, 1, "produces"),
        ],
    )


def test_one_hot_encoding_requires_exact_genre_match(spark, people):
    encoded_df = genres.one_hot_genres(spark, people)
    flags = encoded_df.columns[1:]
    assert len(flags) == 28 and {"genre_drama", "genre_film_noir"} < set(flags)
    assert collect_sorted_rows(encoded_df) == [
        (1, *(flag in ("genre_drama", "genre_film_noir") for flag in flags)),
        (2, *[False] * 28),
    ]


def test_producer_vocabulary_includes_empty_name_and_excludes_null(spark, people):
    encoded_df = teams.one_hot_producers_sparse(spark, people)
    assert collect_sorted_rows(encoded_df) == [(1, [1, 2], 3), (2, [0, 1], 3)]


def test_duplicate_names_do_not_count_as_shared_basket(spark, people):
    assert collect_sorted_rows(teams.name_basket_counts(spark, people)) == [
        ("directs", "Ann", 1, 0, False),
        ("produces", "", 1, 1, False),
        ("produces", "Ann", 2, 2, False),
        ("produces", "Émile", 1, 1, False),
    ]


def test_frequent_name_requires_at_least_500_baskets(spark, soloists):
    assert collect_sorted_rows(teams.name_basket_counts(spark, soloists)) == [
        ("directs", "A", 800, 800, True),
        ("directs", "B", 500, 500, True),
        ("directs", "C", 500, 300, True),
        ("directs", "D", 499, 0, False),
    ]


def test_dropping_solo_titles_first_prunes_a_director(spark, soloists):
    assert collect_sorted_rows(teams.compare_pruning_orders(spark, soloists)) == [
        (["A"], ["B"], 500 / 800, 1.0),
        (["A"], ["C"], 300 / 800, None),
        (["B"], ["A"], 1.0, 1.0),
        (["C"], ["A"], 1.0, None),
    ]


def test_rules_are_mined_per_title_type_and_decade(spark, decades):
    assert_same_rows(
        genres.genre_rules_by_segment(spark, decades).collect(),
        [
            ("movie", 1990, ["Drama"], ["War"], 5 / 12, 0.5, 1.2),
            ("movie", 1990, ["War"], ["Drama"], 5 / 12, 1.0, 1.2),
            ("short", 1990, ["War"], ["Drama"], 5 / 11, 1.0, 1.0),
        ],
    )


def test_director_genre_lift_uses_directed_titles_as_baseline(spark, decades):
    assert_same_rows(
        collaboration.director_genre_rules(spark, decades).collect(),
        [
            (7, ["Drama"], 10, 1.0, 16 / 14),
            (7, BOTH_GENRES, 5, 0.5, 8 / 9),
            (7, ["War"], 5, 0.5, 8 / 9),
        ],
    )
