"""Compare tandem repeats and periodic runs with a brute-force reference. All texts are synthetic."""

from fractions import Fraction
from itertools import groupby, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbasket.llm import suffix_automaton
from reelbasket.llm.periodic_runs import RunRule, collapse_periodic_runs
from reelbasket.llm.suffix_automaton import find_periodic_suffixes
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.llm.memory import measure_peak_memory
from tests.plans import measured_work


def reference_runs(words, thresholds=RunRule()):
    smallest_periods = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(
                thresholds.min_length, thresholds.min_repeats * period
            ):
                smallest_periods.setdefault((start, size + period), period)
            start += size
    runs = [(*span, period) for span, period in smallest_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_result(doc_id, words, thresholds=RunRule()):
    runs = reference_runs(words, thresholds)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    most_repeated_run = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=None
    )
    return (
        doc_id,
        len(words),
        runs,
        len(dropped_indices),
        collapsed_text,
        most_repeated_run,
    )


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(["a", "b", "A", "é🎬"], k=rng.randint(1, 4))
    parts = [generate_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    repeated = [word for part in parts for word in part * rng.randint(1, 5)]
    return repeated[: len(repeated) - rng.randrange(2)] or ["c"]


def assert_finds_all_tandem_repeats(symbols):
    expected = [
        (start, end, period)
        for start, length, period in reference_runs(symbols, RunRule(1, 2))
        for end in range(start + 2 * period, start + length + 1)
    ]
    assert sorted(find_periodic_suffixes(symbols)) == sorted(expected)


def test_automaton_finds_tandem_repeats_in_all_short_sequences():
    for length in range(12):
        for symbols in product("ab", repeat=length):
            assert_finds_all_tandem_repeats(symbols)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=6), st.integers(1, 6)),
        max_size=12,
    )
)
def test_automaton_finds_tandem_repeats_in_repeated_fragments(fragments):
    assert_finds_all_tandem_repeats(
        "".join(fragment * repeats for fragment, repeats in fragments)
    )


@pytest.mark.parametrize(
    "make", [fibonacci_word, lambda n: "a" * n, lambda n: f"b{'a' * n}b" * 2]
)
def test_automaton_scales_near_linearly(monkeypatch, make):
    original_rotate = suffix_automaton._ColouredPaths._rotate
    rotated_nodes = []

    def spy_rotate(paths, node):
        rotated_nodes.append(node)
        original_rotate(paths, node)

    def count_steps(length):
        rotated_nodes.clear()
        return len(list(find_periodic_suffixes(make(length)))) + len(rotated_nodes)

    monkeypatch.setattr(suffix_automaton._ColouredPaths, "_rotate", spy_rotate)
    assert count_steps(16_000) < 12 * count_steps(2_000)


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 2), RunRule(7, 3), RunRule(40, 5)]
)
def test_runs_match_brute_force(spark, rule):
    rng = Random(4)
    texts = [generate_nested_repeats(rng, rng.randint(1, 3)) for _ in range(300)]
    texts += [
        f"{generate_text(n, 9)} {' '.join(texts[n])} {generate_text(n, 9)}".split()
        for n in range(50)
    ]
    texts += [fibonacci_word(700), texts[0], texts[0]]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    expected = [reference_result(*doc, rule) for doc in enumerate(texts)]
    assert sum(len(row[2]) > 1 for row in expected) > 10
    assert_same_rows(collapse_periodic_runs(docs, rule, " ").collect(), expected)


def test_length_and_repeat_thresholds_are_inclusive(spark):
    cases = [(1, 24), (8, 24), (9, 27), (500, 1_500)]
    rows = [
        (
            period * sign,
            " ".join(["<", *(str(i % period) for i in range(length - n_trimmed)), ">"]),
        )
        for period, length in cases
        for sign, n_trimmed in ((1, 0), (-1, 1))
    ]
    result_df = collapse_periodic_runs(make_documents_df(spark, rows, 1)).filter(
        "size(runs) > 0"
    )
    assert collect_sorted_rows(result_df.select("doc_id", "runs")) == [
        (p, [(1, n, p)]) for p, n in cases
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    result_df = collapse_periodic_runs(
        make_documents_df(spark, [(n, "la " * 20 + "la") for n in range(5)], 1)
    )
    assert result_df.filter("size(runs) > 0 OR n_words != 21").isEmpty()


def test_collapse_preserves_surrounding_whitespace(spark):
    text = "  Título\n\n" + "buy\tnow!\n" * 40 + "The  end.\n"
    assert collapse_periodic_runs(
        make_documents_df(spark, [(1, text)])
    ).first().text == ("  Título\n\nbuy\tnow!\nThe  end.\n")


def test_edge_case_rows_pass_through_without_shuffle(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).checkpoint()
    with measured_work(spark) as metrics:
        actual = collapse_periodic_runs(docs).collect()
    expected = [
        (row[0], len(split_on_whitespace(row[1])), [], 0, row[1] or "", None)
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual, expected)
    assert metrics.rows_shuffled == 0
    assert collapse_periodic_runs(docs.limit(0)).collect() == []
    assert collect_sorted_rows(
        collapse_periodic_runs(docs.filter("text IS NULL"), separator=" ")
    ) == [(-1, 0, [], 0, "", None)]


def test_collapses_run_with_very_long_period(spark):
    phrase = generate_text("phrase", 70_000)
    result_df = collapse_periodic_runs(
        make_documents_df(spark, [(1, f"x {phrase} {phrase} {phrase} y")])
    )
    assert collect_sorted_rows(result_df.select("runs", "text")) == [
        ([(1, 210_000, 70_000)], f"x {phrase} y")
    ]


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunRule(min_repeats=1)


def test_automaton_memory_is_bounded_on_long_periodic_input():
    symbols = list(range(4_000)) * 10
    tandem_repeats = find_periodic_suffixes(symbols)
    longest, peak_bytes = measure_peak_memory(lambda: max(tandem_repeats))
    assert longest == (0, len(symbols), 4_000)
    assert peak_bytes < 100 * len(symbols)
