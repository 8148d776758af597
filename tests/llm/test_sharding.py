"""Test shard balance, edge cuts and slot assignment. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from reelbasket.llm.sharding import assign_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.tables import frame

LINKS_SCHEMA = "doc_id long, linked_id long"


def compute_skew_ratio(assignments, n_shards):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert loads.keys() <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return max(loads.values()) * n_shards / loads.total()


def shards_by_text(assignments):
    shards = defaultdict(set)
    for row in assignments:
        shards[row.text_crc32].add(row.shard)
    return shards


def test_duplicates_are_colocated_in_balanced_shards_regardless_of_partitioning(
    spark, shuffling_spark
):
    rows = [
        (n, generate_text(n % 50 if n < 200 else n, 10 + n % 50)) for n in range(1_000)
    ]
    assignments = assign_shards(
        make_documents_df(spark, rows, partitions=1), 8
    ).collect()
    assert compute_skew_ratio(assignments, 8) < 1.02
    assert {len(shards) for shards in shards_by_text(assignments).values()} == {1}
    assert_same_rows(
        assign_shards(make_documents_df(shuffling_spark, rows[::-1]), 8).collect(),
        assignments,
    )


def test_oversized_group_is_split_across_shards(spark):
    rows = [(n, generate_text(n // 6 if n % 3 else "hot", 20)) for n in range(900)]
    rows += [(n, generate_text(n, 20)) for n in range(900, 1_200)]
    assignments = assign_shards(make_documents_df(spark, rows), 8).collect()
    assert compute_skew_ratio(assignments, 8) < 1.02
    assert sum(len(shards) > 1 for shards in shards_by_text(assignments).values()) <= 10


@pytest.mark.parametrize(("n_groups", "uneven"), [(160, 0), (3_200, 0), (1_000, 1)])
def test_duplicate_only_corpus_is_balanced_with_few_split_groups(
    spark, reports, n_groups, uneven
):
    groups = [
        group for group in range(n_groups) for _ in range(10 - uneven * (group % 9))
    ]
    rows = [
        (n, f"{group:0{100 + uneven * (group % 70)}d}")
        for n, group in enumerate(groups)
    ]
    assignments = assign_shards(make_documents_df(spark, rows), 16).collect()
    loads = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(16)
    ]
    assert loads == pytest.approx([sum(loads) / 16] * 16, rel=0.0101)
    n_split = sum(len(shards) > 1 for shards in shards_by_text(assignments).values())
    # With equal-sized groups, the optimal assignment is known to split none of them.
    assert n_split <= 5 * uneven
    assert reports("assign_shards")[-1]["ended_because"]


@pytest.mark.parametrize("free_passes", [0, 3])
def test_full_shards_swap_documents_to_reduce_edge_cut(
    spark, reports, monkeypatch, free_passes
):
    monkeypatch.setattr("reelbasket.llm.sharding._FREE_PASSES", free_passes)
    rng = Random(8)
    links = [
        (n, n // 20 * 20 + offset)
        for n in range(400)
        for offset in rng.sample(range(20), 5)
    ]
    docs = make_documents_df(spark, [(n, f"{n:03d}") for n in range(400)])
    assignments = assign_shards(
        docs, 4, frame(spark, links, LINKS_SCHEMA), slack=0.05
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    n_cut = len(
        {
            frozenset(link)
            for link in links
            if shard_by_doc[link[0]] != shard_by_doc[link[1]]
        }
    )
    assert compute_skew_ratio(assignments, 4) <= 1.05
    expected_random_cut = 0.75 * len(
        {frozenset(link) for link in links if link[0] != link[1]}
    )
    assert (
        n_cut == reports("assign_shards")[-1]["n_cut_links"] < expected_random_cut / 4
    )


def test_every_edge_case_row_is_assigned_a_slot(spark):
    links_df = frame(
        spark, [(None, -1), (-2, -2), (-4, 12_345), (-3, -4), (-3, -4)], LINKS_SCHEMA
    )
    assignments = assign_shards(
        make_documents_df(spark, EDGE_CASE_ROWS), 16, links_df
    ).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows([row[:3] for row in assignments], expected)
    sizes = [row.size for row in assignments]
    assert compute_skew_ratio(assignments, 16) == 16 * max(sizes) / sum(sizes)
    assert len({row.shard for row in assignments if row.doc_id in (-3, -4)}) == 1
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []
