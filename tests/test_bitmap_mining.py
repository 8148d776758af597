"""Test item encoding, bitmap counting and consequent expansion against brute force."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from reelbasket.operators import bitmaps, itemsets, rules
from reelbasket.operators.bitmaps import BasketBitmaps
from reelbasket.operators.item_codes import ItemCodes
from reelbasket.plans.mining import Thresholds, basket_itemsets, mine_baskets
from reelbasket.runtime.staging import stage
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plans import measured_work
from tests.tables import frame
from tests.test_mining import make_baskets_df, brute_force_itemsets_and_rules


def reference_frequent_itemsets(baskets, min_freq, prefix=()):
    for item in sorted(set().union(*baskets)):
        matching = [
            basket for basket in baskets if item in basket and (item,) > prefix[-1:]
        ]
        if len(matching) >= min_freq:
            yield [*prefix, item], len(matching)
            yield from reference_frequent_itemsets(matching, min_freq, (*prefix, item))


def test_item_codes_increase_with_frequency_per_segment(spark, shuffling_spark):
    rows = [("x", "A", 9), ("x", "C", 2), ("x", "B", 2), ("y", "A", 1)]
    for session in (spark, shuffling_spark):
        codes = ItemCodes(
            frame(session, rows, "part string, item string, freq long"), ["part"]
        )
        actual = collect_sorted_rows(codes.table.frame.select("part", "code", "item"))
        assert actual == [("x", 0, "B"), ("x", 1, "C"), ("x", 2, "A"), ("y", 0, "A")]


def test_bitmaps_count_weighted_baskets_by_segment_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmaps, "_CODES_PER_PASS", 300)
    rng = Random(9)
    weights = [1, 1, 1, 2, 7, 2**40 + 1]
    baskets = [
        (
            rng.randrange(2),
            sorted(rng.sample(range(8), rng.randint(1, 3))),
            rng.choice(weights),
        )
        for _ in range(2_000)
    ]
    code_sets = [
        list(codes) for size in (1, 2, 3, 4) for codes in combinations(range(9), size)
    ][::2]
    candidates = [(part, codes) for part in range(3) for codes in code_sets]
    staged = stage(
        frame(spark, baskets, "part int, items array<int>, weight long").repartition(2)
    )
    counts_df = BasketBitmaps(staged, ["part"]).count(
        frame(spark, candidates, "part int, codes array<int>"), "codes"
    )
    expected = [
        (
            part,
            codes,
            sum(w for key, items, w in baskets if key == part and {*codes} <= {*items}),
        )
        for part, codes in candidates
    ]
    assert_same_rows(counts_df.collect(), [row for row in expected if row[2]])


def test_bitmaps_reduce_shuffle_for_large_dense_baskets(spark, monkeypatch):
    rng = Random(10)
    names = [f"Person number {n}" for n in range(50)]
    baskets = [
        {*rng.sample(names, 20), *names[: 5 * (n % 8 == 0)]} for n in range(1_200)
    ]
    expected = list(reference_frequent_itemsets(baskets, 110))
    assert max(len(itemset) for itemset, _ in expected) >= 5

    def measure_shuffle_bytes():
        with measured_work(spark) as metrics:
            result = basket_itemsets(
                make_baskets_df(spark, baskets), Thresholds(0, 0, min_freq=110)
            )
        assert_same_rows(
            result.sets.frame.select("itemset", "freq").collect(), expected
        )
        return metrics.bytes_shuffled

    bitmap_shuffle_bytes = measure_shuffle_bytes()
    monkeypatch.setattr(itemsets, "_SPARSEST_BITMAPS", 0)
    assert bitmap_shuffle_bytes < measure_shuffle_bytes() / 5


def test_bitmap_mining_processes_segments_independently(shuffling_spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_LONGEST_ENUMERATED", 1)
    monkeypatch.setattr(itemsets, "_grow", None)
    rng = Random(11)
    segments = {
        part: [set(rng.sample(part, 3)) for _ in part * 10]
        for part in ("ABCD", "CDEFGH")
    }
    rows = [
        (part, sorted(basket))
        for part, baskets in segments.items()
        for basket in baskets
    ]
    baskets = frame(shuffling_spark, rows, "part string, items array<string>")
    itemsets_df = basket_itemsets(baskets, Thresholds(0.1, 0), by=["part"]).sets.frame
    expected = [
        (key, *row)
        for key in segments
        for row in reference_frequent_itemsets(segments[key], len(key))
    ]
    assert_same_rows(itemsets_df.select("part", "itemset", "freq").collect(), expected)


@pytest.mark.parametrize("few_splits", [0, 10**9])
@pytest.mark.parametrize("min_confidence", [Fraction(3, 5), Fraction(19, 20)])
def test_prunes_supersets_of_low_confidence_consequents(
    spark, monkeypatch, few_splits, min_confidence
):
    original_passing_splits = rules._passing_splits
    evaluated = set()
    passed = set()

    def record_splits(splits_df, *args):
        confident_df = original_passing_splits(splits_df, *args)
        for seen, df in ((evaluated, splits_df), (passed, confident_df)):
            seen.update(("".join(row.itemset), row.mask) for row in df.collect())
        return confident_df

    monkeypatch.setattr(rules, "_passing_splits", record_splits)
    monkeypatch.setattr(rules, "_FEW_SPLITS", few_splits)
    rng = Random(12)
    thresholds = Thresholds(0, min_confidence, min_freq=2)
    item_probs = dict(zip("ABCDEF", (0.97, 0.95, 0.9, 0.8, 0.6, 0.4)))
    baskets = [
        [item for item in item_probs if rng.random() < item_probs[item]]
        for _ in range(80)
    ]
    result = mine_baskets(make_baskets_df(spark, baskets), thresholds)
    assert_same_rows(
        result.rule_table().collect(),
        brute_force_itemsets_and_rules(baskets, thresholds)[1],
    )
    assert max(mask.bit_count() for _, mask in evaluated) > 1 and evaluated > passed
    for itemset, mask in evaluated:
        submasks = {mask & ~(1 << bit) for bit in range(len(itemset))} - {0, mask}
        assert all((itemset, submask) in passed for submask in submasks)
