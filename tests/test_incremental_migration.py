"""Tests that incremental migration detects every change and rebuilds only changed titles."""

from reelbasket.model.documents import TITLES
from reelbasket.operators.nesting import embed_lists
from reelbasket.plans import migration
from reelbasket.queries.documents import migrate_changed_titles
from reelbasket.queries.documents_sql import UPDATED_TITLES
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.plans import measured_work
from tests.tables import title_row, write_tables


def document(tconst, **changes):
    defaults = (*title_row(tconst), ["Drama", "War"], [1, 2, 3], [4], [], [])
    return tuple({**dict(zip(TITLES.columns, defaults)), **changes}.values())


def make_catalog_tables(ids, documents, extra_credits=()):
    base_credits = [(1, "acts_in"), (2, "acts_in"), (3, "acts_in"), (4, "directs")]
    return {
        "cat_title": map(title_row, ids),
        "cat_has_genre": [
            (tconst, genre) for tconst in ids for genre in ("War", "Drama")
        ],
        "cat_credit": [
            *((tconst, *credit) for tconst in ids for credit in base_credits),
            *extra_credits,
        ],
        "migrated_titles": documents,
    }


def test_detects_all_change_types(spark, tmp_path):
    differences = [
        *(
            {"actors": actors}
            for actors in (None, [], [1, 2], [3, 2, 1], [1, 2, 3, None])
        ),
        *({"actors": actors} for actors in ([1, 2, 3, 3], [1, 1, 1, 2, 3], [0, 2, 4])),
        *(
            {"genres": genres}
            for genres in (["War", "Drama"], ["DramaWar"], ["Drama", "war"])
        ),
        *({"writers": writers} for writers in (None, [None], [0])),
        {"directors": [], "writers": [4]},
        {"actors": [1, 2, 4], "directors": [3]},
        {"start_year": None, "end_year": 2000},
        {"original_title": ""},
        {"end_year": 0},
        {"title_type": "movie "},
    ]
    stored_docs = [document(n, **changes) for n, changes in enumerate(differences)]
    stored_docs += map(document, (100, 101, 102))
    ignored_credits = [
        (100, 1, "acts_in"),
        (100, 1, "acts_in"),
        (101, 9, "edits"),
        (999, 1, "writes"),
    ]
    ignored_credits += [(6, 1, "acts_in")] * 2
    folder = write_tables(
        tmp_path,
        make_catalog_tables(
            [row[0] for row in stored_docs], stored_docs, ignored_credits
        ),
    )
    assert collect_sorted_rows(migrate_changed_titles(spark, folder)) == [
        (*document(row[0]), "rebuilt" if row[0] < 100 else "unchanged")
        for row in stored_docs
    ]


def test_aggregates_lists_only_for_changed_titles(
    shuffling_spark, tmp_path, monkeypatch, reports
):
    child_row_counts = []

    def spy_embed_lists(parents, children, key, lists):
        child_row_counts.append(children.count())
        return embed_lists(parents, children, key, lists)

    monkeypatch.setattr(migration, "embed_lists", spy_embed_lists)
    stored_docs = [
        document(n) if n % 100 else document(n, actors=[1]) for n in range(1, 5_001)
    ]
    folder = write_tables(tmp_path, make_catalog_tables(range(5_000), stored_docs))
    assert_matches_sql(
        migrate_changed_titles(shuffling_spark, folder), UPDATED_TITLES, folder
    )
    assert child_row_counts == [2 * 50, 4 * 50]
    (report,) = reports("migrate_changed_titles")
    counts = [
        report[name]
        for name in ("n_built", "inserted", "rebuilt", "deleted", "unchanged")
    ]
    assert counts == [50, 1, 49, 1, 4_950]


def test_unchanged_credits_are_not_shuffled(shuffling_spark, tmp_path):
    actor_ids = range(10, 100_010)
    stored_docs = [
        document(1, end_year=1),
        document(2, actors=[1, 2, 3, *actor_ids]),
        document(3, genres=[]),
    ]
    folder = write_tables(
        tmp_path,
        make_catalog_tables(
            [1, 2, 3], stored_docs, [(2, n, "acts_in") for n in actor_ids]
        ),
    )
    with measured_work(shuffling_spark) as metrics:
        updated_df = migrate_changed_titles(shuffling_spark, folder)
    assert metrics.rows_shuffled < 200
    actions = collect_sorted_rows(updated_df.select("tconst", "migrate_action"))
    assert actions == [(1, "rebuilt"), (2, "unchanged"), (3, "rebuilt")]
