"""Tests that per-task shuffle size stays bounded when one person is credited on every title."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from uuid import uuid4

import pytest

from reelbasket.operators import baskets, partitioning
from reelbasket.operators.baskets import Pruning, distinct_memberships
from reelbasket.queries import collaboration, documents, teams
from tests.comparison import collect_sorted_rows
from tests.plans import get_max_task_shuffle_rows
from tests.tables import title_row, write_tables

N_TITLES, N_OTHERS = 6_000, 1_000
BRIDGE_TABLES = ("directs", "produces")


def make_skewed_crew(title):
    """Pair person 0 (the hot key) with person 1 on every tenth title, else one of many others."""
    return [0, 1 if title % 10 == 0 else 2 + title % N_OTHERS]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    titles = range(N_TITLES)
    tables = {
        "cat_title": [title_row(n) for n in titles],
        "cat_person": [(n, f"P{n}", None, None) for n in range(N_OTHERS + 2)],
        "cat_rating": [(n, Decimal(4 + n % 2 * 4), 10) for n in titles],
        "cat_has_genre": [(n, ("Drama", "Comedy")[n % 2]) for n in titles],
        "cat_credit": [
            (n, person, bridge)
            for n in titles
            for person in make_skewed_crew(n)
            for bridge in BRIDGE_TABLES
        ],
        "title_docs": [
            (*title_row(n), [], [], make_skewed_crew(n), make_skewed_crew(n), None)
            for n in titles
        ],
    }
    return write_tables(tmp_path_factory.mktemp("prolific"), tables)


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def narrow_cluster(cluster):
    """Return a session with too few shuffle partitions for the test data."""
    cluster.conf.set("spark.sql.shuffle.partitions", "1")
    return cluster


def memberships(session, n_extras):
    """Build memberships: A in every basket, B in every tenth, ``n_extras`` more in the first."""
    ids = session.range(N_TITLES)
    memberships_df = (
        ids.selectExpr("id AS basket", "'A' AS item")
        .union(ids.filter("id % 10 = 0").selectExpr("id", "'B'"))
        .union(ids.filter(f"id < {n_extras}").selectExpr("0", "concat('extra ', id)"))
    )
    return distinct_memberships(memberships_df)


@contextmanager
def small_tasks(session):
    context = session.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < get_max_task_shuffle_rows(session, job_group) < N_TITLES


def test_quantiles_of_titles_per_name(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(
            teams.approx_name_count_quantiles(cluster, folder).filter("per_mille = 500")
        )
    assert actual == [(bridge, 500, 902, 6) for bridge in BRIDGE_TABLES]


def test_titles_per_name(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(teams.name_basket_counts(cluster, folder))
    assert (
        len(actual) == 2 * 902 and ("directs", "P0", N_TITLES, N_TITLES, True) in actual
    )


def test_steady_partners(cluster, folder):
    with small_tasks(cluster):
        assert (
            collect_sorted_rows(collaboration.approx_steady_partners(cluster, folder))
            == []
        )


def test_closed_itemsets(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(teams.closed_producer_itemsets(cluster, folder))
    assert [row[0] for row in actual] == [["P0", "P1"]]


def test_mining_stage_counts(cluster, folder):
    with small_tasks(cluster):
        actual = teams.mining_stage_counts(cluster, folder).collect()
    assert [(row.n_baskets, row.n_pruned_baskets) for row in actual] == [
        (N_TITLES, 600)
    ] * 2


@pytest.mark.parametrize("n_extras", [0, 900])
@pytest.mark.parametrize(("count_solo", "n_counted"), [(True, N_TITLES), (False, 600)])
def test_basket_counting_scales_beyond_configured_shuffle_partitions(
    narrow_cluster, monkeypatch, count_solo, n_counted, n_extras
):
    monkeypatch.setattr(baskets, "_FEW_ITEMS", 1)
    basket_items = memberships(narrow_cluster, n_extras)
    with small_tasks(narrow_cluster):
        pruning = Pruning(basket_items, 500, count_solo)
        n_items = pruning.n_remaining_items(pruning.baskets_to_mine(0.001))
        assert (pruning.n_baskets, pruning.n_pruned_baskets, n_items) == (
            n_counted,
            600,
            2,
        )


def test_sparse_encoding(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(teams.one_hot_producers_sparse(cluster, folder))
    assert len(actual) == N_TITLES and (0, [0, 1], 902) in actual


def test_pruned_rules(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(teams.producer_rules_tables(cluster, folder))
    assert actual == [(["P0"], ["P1"], 1.0, 1.0, 1.0), (["P1"], ["P0"], 1.0, 1.0, 1.0)]


def test_pruned_rules_scale_beyond_configured_shuffle_partitions(
    narrow_cluster, folder
):
    with small_tasks(narrow_cluster):
        actual = collect_sorted_rows(
            teams.producer_rules_tables(narrow_cluster, folder)
        )
    assert actual == [(["P0"], ["P1"], 1.0, 1.0, 1.0), (["P1"], ["P0"], 1.0, 1.0, 1.0)]


def test_oversized_basket_is_merged_from_partial_results(narrow_cluster):
    basket_items = memberships(narrow_cluster, n_extras=900)
    with small_tasks(narrow_cluster):
        actual = collect_sorted_rows(Pruning(basket_items, min_count=1).baskets())
    oversized_basket = sorted(["A", "B", *(f"extra {n}" for n in range(900))])
    assert actual == [
        (0, oversized_basket),
        *((n, ["A", "B"]) for n in range(10, N_TITLES, 10)),
    ]


def test_unpruned_rules(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(teams.director_rules_unpruned(cluster, folder))
    partner_counts = Counter(
        f"P{make_skewed_crew(title)[1]}" for title in range(N_TITLES)
    )
    assert actual == sorted(
        ([name], ["P0"], n / N_TITLES, 1.0, 1.0) for name, n in partner_counts.items()
    )


def test_resolve_credit_names(cluster, folder):
    with small_tasks(cluster):
        actual = collect_sorted_rows(documents.resolve_credit_names(cluster, folder))
    assert len(actual) == N_TITLES and (0, [], ["P0", "P1"], ["P0", "P1"], []) in actual
