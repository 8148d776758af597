"""Compare SimHash fingerprints and connected components with brute force. All texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelbasket.llm import hamming_join
from reelbasket.llm.hamming_join import embed, link_fingerprints
from reelbasket.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.plans import measured_work
from tests.tables import frame


def reference_fingerprint(text):
    words = split_on_whitespace(
        "".join(c.lower() if c.isascii() else c for c in text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(vertices, links):
    """Map each vertex to the smallest vertex in its connected component."""
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for link in links:
        low, high = sorted(map(find_root, link))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}


def brute_force_links(fingerprints, max_distance):
    values = np.array(sorted(fingerprints), np.uint64)
    for i, value in enumerate(values):
        for other in values[:i][np.bitwise_count(values[:i] ^ value) <= max_distance]:
            yield int(value), int(other)


def assert_join_is_exact(spark, fingerprints, max_distance, block_size):
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = frame(spark, zip(signed_fingerprints), "fingerprint long")
    links = link_fingerprints(fingerprints_df, max_distance, block_size).collect()
    expected = connected_components(
        fingerprints, brute_force_links(fingerprints, max_distance)
    )
    assert (
        connected_components(fingerprints, ((a % 2**64, b % 2**64) for a, b in links))
        == expected
    )
    return links


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    shifts = range(0, 64, 2)
    a, b = (
        np.array([np.bitwise_count(x >> s & 3) for s in shifts], int)
        for x in (left, right)
    )
    distance = np.bitwise_count(embed(left) ^ embed(right))
    assert (distance == abs(a - b).sum(axis=0)).all()
    assert (distance <= np.bitwise_count(left ^ right)).all()


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(0, 100), (3, 100), (4, 100), (4, 1), (7, 9)]
)
def test_connects_all_pairs_within_max_distance(
    shuffling_spark, max_distance, block_size
):
    rng = Random(max_distance)
    bases = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1_000))]
    variants = [
        flip_random_bits(rng, base, max_distance + (n % 4 == 3))
        for n, base in enumerate(bases)
    ]
    assert_join_is_exact(shuffling_spark, {*bases, *variants}, max_distance, block_size)


def test_skewed_cell_is_split_before_shuffle(spark):
    def count_shuffled_rows(n):
        fingerprints_df = spark.range(n).selectExpr(
            "shiftleft(xxhash64(id), 22) AS fingerprint"
        )
        with measured_work(spark) as metrics:
            hamming_join.link_fingerprints(fingerprints_df, 4, block_size=100).collect()
        return metrics.rows_shuffled

    assert count_shuffled_rows(8_000) < 10 * count_shuffled_rows(2_000)


@pytest.mark.parametrize("block_size", [100_000, 20])
def test_skewed_cell_is_refined_without_losing_links(spark, block_size):
    rng = Random(5)
    bases = [rng.getrandbits(42) << 22 for _ in range(3_000)]
    # Flip two bits in each of the other grids so pairs can only match in the skewed cell.
    flips = [rng.sample(range(22, 44), 2) + rng.sample(range(44, 64), 2) for _ in bases]
    variants = [
        base ^ sum(1 << bit for bit in bits) for base, bits in zip(bases, flips)
    ]
    assert_join_is_exact(spark, {*bases, *variants}, 4, block_size)


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    rng = Random(6)
    cluster = {flip_random_bits(rng, 0x0123_4567_89AB_CDEF, 2) for _ in range(1_000)}
    assert len(assert_join_is_exact(spark, cluster, 4, 200)) <= 4 * len(cluster)


def test_join_is_exact_at_boundary_of_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(0)
    bit_scores = rng.normal(size=64) + 0.25 * rng.normal(size=(6_000, 64))
    cluster = set(np.packbits(bit_scores > 0, axis=1).view(np.uint64).ravel().tolist())
    assert_join_is_exact(spark, cluster, 4, 100_000)


def test_sweep_skips_only_pairs_in_same_component():
    rng = np.random.default_rng(1)
    cells, components = rng.integers(5, size=(2, 300))
    sweep = hamming_join._Sweep(
        cells.astype(np.uint64), rng.random(300) < 0.7, np.arange(300)
    )

    def normalize_pairs(pairs):
        return sorted(
            sorted(pair) for left, right in pairs for pair in zip(left, right)
        )

    expected = [
        pair
        for pair in normalize_pairs(sweep.pairs())
        if components[pair[0]] != components[pair[1]]
    ]
    assert normalize_pairs(sweep.pairs_across(components[sweep.vertex])) == expected


def test_rebatching_does_not_split_tiles(monkeypatch):
    monkeypatch.setattr(hamming_join, "_ROWS_PER_SWEEP", 10)
    tiles = np.repeat(np.arange(-15, 15), np.arange(30) % 12 + 1)
    batches = pa.table({"tile": tiles}).to_batches(7)
    sweeps = [
        rows["tile"].to_pylist() for rows in hamming_join._rebatch_by_tile(batches)
    ]
    assert len(sweeps) > 5 and sum(sweeps, []) == tiles.tolist()
    assert sum(len(set(sweep)) for sweep in sweeps) == 30


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = [
        (n, f"{generate_text(n % 9, 300)} {generate_text(n, n // 9)}")
        for n in range(90)
    ] + EDGE_CASE_ROWS
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = connected_components(
        fingerprints, brute_force_links(set(fingerprints), 4)
    )

    def get_min_doc_id(fingerprint):
        ids = (
            row[0]
            for row, fp in zip(rows, fingerprints)
            if components[fp] == components[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = make_documents_df(spark, rows)
    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in find_near_duplicate_groups(docs).collect()
    ]
    assert len(set(components.values())) < len(components) - 20
    assert_same_rows(
        actual,
        [(row[0], fp, get_min_doc_id(fp)) for row, fp in zip(rows, fingerprints)],
    )

    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert_same_rows(
        [
            (row.doc_id, components[reference_fingerprint(row.text)])
            for row in deduplicated
        ],
        [(get_min_doc_id(root), root) for root in set(components.values())],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
