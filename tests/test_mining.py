"""Tests for itemsets, rules and pruning against hand-computed and brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbasket.functions.ratios import to_exact_ratio, ratio_sort_key
from reelbasket.operators import frames
from reelbasket.operators import itemsets as itemset_mining
from reelbasket.operators.baskets import (
    Pruning,
    distinct_memberships,
    prune_until_stable,
)
from reelbasket.plans.mining import (
    Thresholds,
    basket_itemsets,
    mine_baskets,
    mine_teams,
)
from reelbasket.queries.teams import director_rules_tables
from tests.comparison import assert_same_rows, data_dir, collect_sorted_rows
from tests.plans import measured_work
from tests.tables import frame


def make_baskets_df(spark, baskets):
    rows = enumerate(sorted(basket) for basket in baskets)
    return frame(spark, rows, "basket long, items array<string>")


def make_memberships_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(spark, rows, "basket long, item string")


def nonempty_subsets(items):
    return [
        subset
        for size in range(len(items))
        for subset in combinations(sorted(items), size + 1)
    ]


def brute_force_itemsets_and_rules(baskets, thresholds):
    n = len(baskets)
    counts = Counter(
        subset for basket in baskets for subset in nonempty_subsets(basket)
    )
    min_freq = max(thresholds.min_freq, thresholds.min_support * n)
    frequent = {itemset: freq for itemset, freq in counts.items() if freq >= min_freq}
    rules = []
    for itemset, freq in frequent.items():
        for antecedent in nonempty_subsets(itemset)[:-1]:
            consequent = tuple(item for item in itemset if item not in antecedent)
            confidence = Fraction(freq, counts[antecedent])
            if confidence >= thresholds.min_confidence:
                lift = confidence * n / counts[consequent]
                rules.append(
                    (
                        list(antecedent),
                        list(consequent),
                        freq / n,
                        float(confidence),
                        float(lift),
                    )
                )
    return [
        (list(itemset), freq, freq / n) for itemset, freq in frequent.items()
    ], rules


def test_rules_allow_multi_item_consequents_and_thresholds_are_inclusive(spark):
    baskets_df = make_baskets_df(spark, "ABC ABC AB AC BC A D CD".split())
    rules = collect_sorted_rows(
        mine_baskets(baskets_df, Thresholds(0.25, 0.5)).rule_table()
    )
    assert len(rules) == 10
    assert (["B"], ["A", "C"], 0.25, 0.5, 4 / 3) in rules


def test_support_is_compared_as_exact_fraction(spark):
    itemsets = basket_itemsets(
        make_baskets_df(spark, "A" * 7 + "B" * 93), Thresholds(0.07, 1)
    )
    assert collect_sorted_rows(itemsets.with_support()) == [
        (["A"], 7, 0.07),
        (["B"], 93, 0.93),
    ]


def test_threshold_must_be_between_zero_and_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        to_exact_ratio(30)


def test_ratios_sort_correctly_beyond_double_precision(spark):
    large = 10**17
    ratios = [
        (large - 2, large - 1),
        (large - 1, large),
        (large, large + 1),
        (large, large),
    ]
    assert {numerator / denominator for numerator, denominator in ratios} == {1.0}
    ratios_df = frame(spark, ratios[::-1], "part long, whole long")
    assert (
        ratios_df.orderBy(ratio_sort_key(F.col("part"), F.col("whole"))).collect()
        == ratios
    )


@pytest.mark.parametrize(
    ("longest_enumerated", "is_dense"), [(2, False), (2, True), (16, False)]
)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    baskets=st.lists(st.sets(st.sampled_from("ABCDEF")), min_size=8, max_size=30),
    thresholds=st.builds(
        Thresholds,
        min_support=st.fractions(0, Fraction(1, 4), max_denominator=20),
        min_confidence=st.fractions(0, 1, max_denominator=6),
        min_freq=st.integers(1, 2),
    ),
)
def test_all_strategies_match_brute_force(
    spark, longest_enumerated, is_dense, baskets, thresholds
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(itemset_mining, "_LONGEST_ENUMERATED", longest_enumerated)
        patch.setattr(itemset_mining, "_is_dense", lambda *_: is_dense)
        result = mine_baskets(make_baskets_df(spark, baskets), thresholds)
    expected_itemsets, expected_rules = brute_force_itemsets_and_rules(
        baskets, thresholds
    )
    assert_same_rows(result.itemsets.with_support().collect(), expected_itemsets)
    assert_same_rows(result.rule_table().collect(), expected_rules)


@pytest.mark.parametrize("min_freq", [2, 5])
def test_splitting_by_frequent_pairs_matches_brute_force(spark, monkeypatch, min_freq):
    limits = {"_LONGEST_ENUMERATED": 5, "_LONGEST_SPLIT_WHOLE": 3, "_FEW_PAIRS": 0}
    for limit, value in {**limits, "_SPARSEST_BITMAPS": 0}.items():
        monkeypatch.setattr(itemset_mining, limit, value)
    rng = Random(min_freq)
    thresholds = Thresholds(0, 1, min_freq=min_freq)
    baskets = [rng.sample("ABCDEFGHIJKLMN", rng.randint(1, 7)) for _ in range(40)]
    baskets += baskets[:8]
    itemsets = basket_itemsets(make_baskets_df(spark, baskets), thresholds)
    assert_same_rows(
        itemsets.with_support().collect(),
        brute_force_itemsets_and_rules(baskets, thresholds)[0],
    )


def test_shuffle_volume_scales_linearly_with_basket_length(spark):
    def count_shuffled_rows(length):
        items = [f"{number:04d}" for number in range(length)]
        adjacent_pairs = [items[i : i + 2] for i in range(0, length, 2)]
        baskets_df = make_baskets_df(spark, [items] * 3 + adjacent_pairs * 2)
        with measured_work(spark) as metrics:
            itemsets_df = basket_itemsets(
                baskets_df, Thresholds(0, 0, min_freq=5)
            ).sets.frame
        expected = [
            (itemset, 5) for itemset in [*([item] for item in items), *adjacent_pairs]
        ]
        assert_same_rows(itemsets_df.select("itemset", "freq").collect(), expected)
        return metrics.rows_shuffled

    assert count_shuffled_rows(2_000) <= 2.2 * count_shuffled_rows(1_000)


@pytest.mark.parametrize("n_long", [1, 2])
def test_long_baskets_are_counted_without_enumerating_subsets(shuffling_spark, n_long):
    items = [f"{number:03d}" for number in range(100 * n_long)]
    long_baskets = [items[i : i + 100] for i in range(0, len(items), 100)]
    adjacent_pairs = [items[i : i + 2] for i in range(0, len(items), 2)]
    partial_overlap_baskets = [[items[0], "other"], ["other"]]
    baskets_df = make_baskets_df(
        shuffling_spark, [*long_baskets, *adjacent_pairs, *partial_overlap_baskets]
    )
    itemsets_df = basket_itemsets(baskets_df, Thresholds(0, 0, min_freq=2)).sets.frame
    itemsets_seen_twice = [*([item] for item in items[1:]), *adjacent_pairs, ["other"]]
    expected = [([items[0]], 3), *((itemset, 2) for itemset in itemsets_seen_twice)]
    assert_same_rows(itemsets_df.select("itemset", "freq").collect(), expected)


def test_long_basket_is_counted_only_in_its_segment(spark):
    long_basket = sorted("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rows = [("x", long_basket), ("x", ["A", "B"]), ("y", ["A", "B"]), ("y", ["B"])]
    baskets_df = frame(spark, rows, "segment string, items array<string>")
    itemsets = basket_itemsets(baskets_df, Thresholds(0, 0, min_freq=2), by=["segment"])
    assert collect_sorted_rows(
        itemsets.with_support().select("segment", "itemset")
    ) == [
        ("x", ["A"]),
        ("x", ["A", "B"]),
        ("x", ["B"]),
        ("y", ["B"]),
    ]


def test_large_itemset_generates_all_possible_rules(spark, monkeypatch):
    monkeypatch.setattr(frames, "_GENERATED_ROWS_PER_TASK", 10_000)
    result = mine_baskets(make_baskets_df(spark, ["ABCDEFGHIJ"] * 3), Thresholds(1, 1))
    assert (result.itemsets.sets.rows, result.rules.rows) == (
        2**10 - 1,
        3**10 - 2**11 + 1,
    )


@pytest.mark.parametrize(
    ("count_solo", "remaining", "n_rules"),
    [(True, "AB AB ABC AC", 11), (False, "AB AB AB", 2)],
)
def test_pruning_is_a_single_pass(spark, count_solo, remaining, n_rules):
    memberships_df = make_memberships_df(spark, "AB AB ABC AC C D AD".split())
    baskets = collect_sorted_rows(
        Pruning(distinct_memberships(memberships_df), 3, count_solo).baskets()
    )
    assert ["".join(items) for _, items in baskets] == remaining.split()
    result = mine_teams(memberships_df, Thresholds(0.001, 0.3, min_count=3), count_solo)
    assert (result.input_counts["n_pruned_baskets"], result.rules.rows) == (
        len(baskets),
        n_rules,
    )


def test_skewed_basket_is_pruned_before_aggregation(spark):
    skewed_basket = ["A", "B", *(f"extra {number}" for number in range(1_000))]
    memberships_df = make_memberships_df(spark, [skewed_basket, *["AB"] * 1_000])
    result = mine_teams(memberships_df, Thresholds(0.01, 0.5))
    assert collect_sorted_rows(
        result.itemsets.baskets.frame.select("items", "weight")
    ) == [(["A", "B"], 1_001)]


def test_iterative_pruning_removes_chain_and_keeps_cycle(spark):
    memberships_df = make_memberships_df(spark, "AB BC CAZ CD DE EF FG GH".split())
    assert collect_sorted_rows(
        prune_until_stable(distinct_memberships(memberships_df), 2)
    ) == [
        (0, ["A", "B"]),
        (1, ["B", "C"]),
        (2, ["A", "C"]),
    ]


def test_rule_job_applies_thresholds_and_reports_top_ten(spark, reports):
    rules_df = director_rules_tables(
        spark, data_dir("sf0.001"), min_count=50, min_confidence=0.9
    )
    confidences = sorted((rule.confidence for rule in rules_df.collect()), reverse=True)
    (report,) = reports("director_rules_tables")
    assert report["n_rules"] == len(confidences) > 10
    assert report["n_baskets"] > report["n_pruned_baskets"] > 0
    assert [rule["confidence"] for rule in report["top_rules"]] == confidences[:10]
    assert len(report["top_itemsets"]) == 10
    assert confidences[-1] >= 0.9
