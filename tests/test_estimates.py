"""Tests that compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from reelbasket.plans.estimates import sampled_genre_itemsets
from reelbasket.queries import collaboration, genres, teams
from reelbasket.queries.genres_sql import DOCUMENT_GENRES
from reelbasket.queries.mining_sql import itemsets
from reelbasket.queries.teams_sql import NAMED_CREDITS
from reelbasket.sources.collections import open_collections
from tests.comparison import (
    assert_matches_sql,
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
)


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    folders = {
        "ordinary": data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return folders[request.param]


def run_exact_query(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def test_people_per_genre_are_within_five_percent(spark, folder):
    counts_sql = """
        SELECT genre_name, bridge, count(*), count(DISTINCT nconst)
        FROM cat_credit JOIN (SELECT DISTINCT * FROM cat_has_genre) USING (tconst) GROUP BY ALL
    """
    estimates = collect_sorted_rows(
        collaboration.approx_people_per_genre(spark, folder)
    )
    for estimated, exact in zip(
        estimates, sorted(run_exact_query(folder, counts_sql)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05)


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    titles_per_name_sql = f"""
        SELECT bridge, list(n ORDER BY n)
        FROM (SELECT bridge, count(DISTINCT basket) AS n
              FROM ({NAMED_CREDITS}) GROUP BY bridge, item)
        GROUP BY bridge
    """
    sorted_counts_by_bridge = dict(run_exact_query(folder, titles_per_name_sql))
    estimates = teams.approx_name_count_quantiles(spark, folder).collect()
    assert len(estimates) == 4 * len(sorted_counts_by_bridge)
    for bridge, per_mille, n_names, estimate in estimates:
        counts = sorted_counts_by_bridge[bridge]
        target_rank = per_mille / 1000 * len(counts)
        tolerance = 0.0005 * len(counts) + 1
        assert n_names == len(counts) and estimate in counts
        assert bisect_left(counts, estimate) + 1 <= target_rank + tolerance
        assert bisect_right(counts, estimate) >= target_rank - tolerance


def test_sampling_finds_clearly_frequent_itemsets_and_excludes_rare_ones(spark):
    folder = data_dir("sf0.1")
    support_sql = (
        f"SELECT itemset, freq / n FROM ({itemsets(DOCUMENT_GENRES, per_mille=5)})"
    )
    exact_support = {
        tuple(itemset): support
        for itemset, support in run_exact_query(folder, support_sql)
    }
    sampled = collect_sorted_rows(genres.sampled_genre_itemsets(spark, folder))
    for itemset, support, n_sampled in sampled:
        assert 45_000 <= n_sampled <= 55_000
        assert exact_support[tuple(itemset)] >= 0.0075
        assert support == pytest.approx(exact_support[tuple(itemset)], abs=0.01)
    clearly_frequent = {
        itemset for itemset, support in exact_support.items() if support >= 0.0125
    }
    assert clearly_frequent <= {tuple(itemset) for itemset, *_ in sampled}

    repartitioned_df = open_collections(spark, folder)["titles"].repartition(5)
    assert collect_sorted_rows(sampled_genre_itemsets(repartitioned_df)) == sampled


def test_sampling_uses_all_baskets_for_small_input(spark, awkward_dir):
    expected_sql = f"""
        SELECT itemset, freq / n AS approx_support, n AS n_sampled
        FROM ({itemsets(DOCUMENT_GENRES, per_mille=10)})
    """
    assert_matches_sql(
        genres.sampled_genre_itemsets(spark, awkward_dir), expected_sql, awkward_dir
    )
