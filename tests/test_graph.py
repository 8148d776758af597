"""Tests for graph reachability over long chains and very large groups."""

from random import Random

from pyspark.sql import functions as F

from reelbasket.operators import graph
from reelbasket.operators.graph import connected_components, shortest_hop_counts
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import frame

SCHEMA = "group long, member long"


def make_chain_memberships(members, first_group=0):
    """Return (group, member) rows that link each member to the next."""
    edges = enumerate(zip(members, members[1:]), first_group)
    return [(group, member) for group, pair in edges for member in pair]


def test_connected_components_converge_on_long_chains(spark):
    ascending = list(range(5_000))
    shuffled = Random(0).sample(range(5_000, 8_000), 3_000)
    rows = [
        *make_chain_memberships(ascending),
        *make_chain_memberships(shuffled, 10_000),
        (-1, -7),
        (-1, -7),
    ]
    components_df = connected_components(frame(spark, rows, SCHEMA))
    assert_same_rows(
        components_df.select("member", "component", "component_size").collect(),
        [
            (-7, -7, 1),
            *((m, 0, 5_000) for m in ascending),
            *((m, 5_000, 3_000) for m in shuffled),
        ],
    )


def test_hop_counts_use_shortest_path(spark, monkeypatch):
    monkeypatch.setattr(graph, "_MAX_OPEN_LAYERS", 3)
    cycle = make_chain_memberships([*range(13), 0])
    disconnected = make_chain_memberships([20, 21], 100)
    hops_df = shortest_hop_counts(
        frame(spark, cycle + disconnected, SCHEMA), frame(spark, [(0,)], "member long")
    )
    assert collect_sorted_rows(hops_df) == [
        *((m, min(m, 13 - m)) for m in range(13)),
        (20, None),
        (21, None),
    ]


def test_large_group_members_are_reachable_in_one_hop(spark):
    large_group_df = spark.range(200_000).select(
        F.lit(1).alias("group"), F.col("id").alias("member")
    )
    hops_df = shortest_hop_counts(large_group_df, frame(spark, [(5,)], "member long"))
    assert collect_sorted_rows(hops_df.groupBy("hops").count()) == [
        (0, 1),
        (1, 199_999),
    ]
    components_df = (
        connected_components(large_group_df)
        .select("component", "component_size")
        .distinct()
    )
    assert collect_sorted_rows(components_df) == [(0, 200_000)]


def test_search_does_not_restage_memberships_until_half_are_visited(spark, monkeypatch):
    staged_dfs, stage_table = [], graph.stage_table
    monkeypatch.setattr(
        graph, "stage_table", lambda df: staged_dfs.append(df) or stage_table(df)
    )
    rows = [
        *make_chain_memberships(range(6)),
        *((99, member) for member in range(100, 200)),
    ]
    hops_df = shortest_hop_counts(
        frame(spark, rows, SCHEMA), frame(spark, [(0,)], "member long")
    )
    assert collect_sorted_rows(hops_df.dropna()) == [
        (member, member) for member in range(6)
    ]
    assert len(staged_dfs) == 1
