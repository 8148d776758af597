"""Test data mixing against exact water-filling and sorted-scan references. Texts are synthetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelbasket.llm.mixing import Recipe, mix_documents, plan_mix
from reelbasket.llm.prefix_sums import with_exclusive_prefix_sum
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.plans import measured_work
from tests.tables import frame

RECIPE = Recipe((5, 2, 1), budget=1.5, max_epochs=2)
ROWS = [
    (n, generate_text(n, 50 + 7 * (n % 90)), "en", f"s{min(n % 12, 7)}")
    for n in range(300)
] + EDGE_CASE_ROWS


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(RECIPE.weights)))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        if not (
            capped_sources := [s for s, share in shares.items() if share > 2 * sizes[s]]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_reach_targets_with_full_epochs_plus_sample(shuffling_spark):
    plan = plan_mix(make_documents_df(shuffling_spark, ROWS), RECIPE).collect()
    assert_same_rows(
        [row[:2] for row in plan],
        [(row[0], len(split_on_whitespace(row[1]))) for row in ROWS],
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [float(target)] * len(rows)
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in rows if row.size} <= {epochs, min(epochs + 1, 2)}


def test_mix_matches_plan_regardless_of_partitioning(spark):
    planned_copies = Counter()
    for row in plan_mix(make_documents_df(spark, ROWS, partitions=1), RECIPE).collect():
        planned_copies[row.doc_id] += row.copies
    docs = make_documents_df(spark, ROWS[::-1], partitions=5)
    mixed_rows = mix_documents(docs, RECIPE).collect()
    assert Counter(row.doc_id for row in mixed_rows) == +planned_copies
    assert set(mixed_rows) <= set(docs.collect())


def test_sampling_is_weighted_by_quality(spark):
    docs = make_documents_df(
        spark, [(n, "word") for n in range(6_000)] + [(-1, "word", "en", "unlisted")]
    )
    quality = F.lit([None, 1.0, 4.0])[F.pmod("doc_id", 3)]
    plan = plan_mix(docs, Recipe({"web": 1}, budget=0.05), quality)
    sample_counts = Counter(
        row.doc_id % 3 for row in plan.filter("copies = 1").collect()
    )
    assert (
        sample_counts.total() == 300
        and sample_counts[0] <= 2
        and 3 < sample_counts[2] / sample_counts[1] < 5
    )
    assert collect_sorted_rows(
        plan.filter("doc_id = -1").select("target", "taken")
    ) == [(0.0, 0)]


def test_sampling_selects_smallest_exponential_keys(spark):
    def exponential_key(doc_id, text):
        state = 42
        text_hash = xxh64_intdigest(text.encode(), 42).to_bytes(8, "little")
        for part in (bytes(4), doc_id.to_bytes(8, "little"), b"web", text_hash):
            state = xxh64_intdigest(part, state)
        return -math.log(((state >> 12) + 0.5) / 2**52) / (1 + doc_id % 5)

    rows = [row[:2] for row in ROWS[:300]]
    remaining_budget = 0.3 * sum(len(split_on_whitespace(text)) for _, text in rows)
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: exponential_key(*row)):
        expected.append(
            (doc_id, 1 + (len(split_on_whitespace(text)) / 2 < remaining_budget))
        )
        remaining_budget -= len(split_on_whitespace(text))
    plan = plan_mix(
        make_documents_df(spark, rows), Recipe({"web": 1}, 1.3), 1 + F.col("doc_id") % 5
    )
    assert_same_rows(plan.select("doc_id", "copies").collect(), expected)


def test_ties_on_id_and_text_are_broken_deterministically(spark):
    rows = [(1, "One text", lang, "web") for lang in ("fr", "de", "en")]
    for input_rows in (rows, rows[::-1]):
        mixed_df = mix_documents(
            make_documents_df(spark, input_rows, partitions=1), Recipe({"web": 1})
        )
        assert collect_sorted_rows(mixed_df.select("lang")) == [("de",)] * 3


def test_empty_corpus_or_empty_texts_return_no_rows(spark):
    assert plan_mix(make_documents_df(spark, []), RECIPE).collect() == []
    assert (
        mix_documents(make_documents_df(spark, [(1, ""), (2, None)]), RECIPE).collect()
        == []
    )


def test_prefix_sums_carry_across_range_partitions(shuffling_spark):
    groups = {None: range(5), "hot": range(400), "rare": range(1)}
    rows = [(group, n, n % 7) for group, numbers in groups.items() for n in numbers]
    expected = [
        (group, n, n % 7, prefix_sum)
        for group, numbers in groups.items()
        for n, prefix_sum in zip(
            numbers, accumulate((n % 7 for n in numbers), initial=0)
        )
    ]
    amounts = frame(shuffling_spark, rows, "group string, n int, amount long")
    totals = with_exclusive_prefix_sum(amounts, "amount", ["n"], "before", ["group"])
    assert_same_rows(totals.collect(), expected)


def test_mix_shuffles_texts_once(shuffling_spark):
    mixed_df = mix_documents(
        make_documents_df(shuffling_spark, ROWS[:300]).checkpoint(), RECIPE
    )
    with measured_work(shuffling_spark) as metrics:
        n_selected = len(set(mixed_df.collect()))
    assert metrics.rows_shuffled == 300 + n_selected
