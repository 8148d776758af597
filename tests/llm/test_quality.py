"""Test quality rules against brute force and across source distributions. All texts are synthetic."""

import math
import re
import time
from collections import Counter
from functools import cache
from random import Random

import pytest

from reelbasket.llm import quantile_sketch
from reelbasket.llm.quality import QUALITY_SIGNALS, drop_low_quality, evaluate_quality
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.tables import frame

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    )


def with_pipe_separators(text):
    return text.replace(" ", " | ")


def test_metrics_match_brute_force(shuffling_spark):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "é# ", "\n", "\r\n", "\t", "<"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(300)
    ]
    rows += [(300, f"a b c d e {generate_text(1, 40)} a b c d e"), *EDGE_CASE_ROWS]
    result_df = evaluate_quality(make_documents_df(shuffling_spark, rows))
    expected = [reference_quality_metrics(*row[:2]) for row in rows]
    assert_same_rows(result_df.select(*BASE_COLUMNS, "base_failed").collect(), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert collect_sorted_rows(
        result_df.filter("doc_id = 300").select("n_repeat_words", "base_failed")
    ) == [(10, False)]


def test_outliers_are_relative_to_peer_group(spark):
    rows = [(n, generate_text(n, 100), "en", "web") for n in range(60)]
    rows += [
        (100 + n, with_pipe_separators(generate_text(n, 50)), "en", "tables")
        for n in range(12)
    ]
    rows += [
        (201, with_pipe_separators(generate_text(0, 50)), "en", "web"),
        (202, generate_text(0, 100).upper(), "en", "web"),
        (
            203,
            " ".join(f"{word} {word}" for word in generate_text(0, 50).split()),
            "en",
            "web",
        ),
        (
            204,
            with_pipe_separators(generate_text(0, 50)),
            "en",
            "too few to set a norm",
        ),
        (205, with_pipe_separators(generate_text(0, 50)), None, None),
        (206, generate_text(0, 100), None, None),
        (207, f"{generate_text(0, 11)} & co", "en", "web"),
    ]
    rejected = (
        evaluate_quality(make_documents_df(spark, rows), prior_peers=10)
        .filter("NOT kept")
        .collect()
    )
    reasons = {row.doc_id: row.outliers for row in rejected}
    assert reasons.keys() == {201, 202, 203, 204, 205}
    assert (reasons[202], reasons[203]) == (["capitals"], ["echoes"])
    assert all("symbols" in reasons[doc_id] for doc_id in (201, 204, 205))


def make_text_with_symbols(seed, n_symbols, n_words=300):
    words = generate_text(seed, n_words).split()
    return " ".join(
        f"{word}#" if i < n_symbols else word for i, word in enumerate(words)
    )


def reference_norm(values, n, fallback_spread, prior):
    """Return the median and spreads from sketch bucket midpoints, shrunk towards the prior."""
    gamma, sorted_values = 1.01 / 0.99, sorted(values)
    quartiles = (
        sorted_values[math.ceil(len(values) * rank / 100) - 1] for rank in (25, 50, 75)
    )
    q1, median, q3 = (
        x and 0.99 * gamma ** math.ceil(math.log(x, gamma)) for x in quartiles
    )
    group_stats = (
        median,
        median - q1 or fallback_spread,
        q3 - median or fallback_spread,
    )
    weight, prior = n / (n + 100), prior or group_stats
    spreads = (
        a**weight * b ** (1 - weight) for a, b in zip(group_stats[1:], prior[1:])
    )
    return (n * median + 10 * prior[0]) / (n + 10), *spreads


def test_verdicts_match_reference_peer_quantiles(spark):
    rng = Random(15)
    group_keys = (
        [("en", "web")] * 6 + [("en", "wiki")] * 2 + [("de", "web"), (None, None)]
    )
    rows = [
        (
            n,
            make_text_with_symbols(n, rng.paretovariate(0.9), rng.randint(12, 300)),
            *group_keys[n % 10],
        )
        for n in range(500)
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(make_documents_df(spark, rows), fence=2).collect()
    }

    @cache
    def compute_baseline(group_key, numerator, denominator, fallback_spread):
        baseline = None
        group_size = sum(row[2:] == group_key for row in rows)
        for depth in range(3):
            peers = [
                results[row[0]]
                for row in rows
                if row[2 : 2 + depth] == group_key[:depth]
            ]
            values = [
                peer[numerator] / (peer[denominator] if denominator else 1)
                for peer in peers
            ]
            baseline = reference_norm(
                values,
                len(values) - group_size * (depth == 1),
                fallback_spread,
                baseline,
            )
        return baseline

    def is_outlier(row, group_key, signal):
        median, lower_spread, upper_spread = compute_baseline(
            group_key, signal.part, signal.whole, signal.flat_spread
        )
        multiplier = 2 * math.sqrt(
            max(compute_baseline(group_key, "n_words", None, 1)[0] / row.n_words, 1)
        )
        value = row[signal.part] / row[signal.whole]
        std_error = value / math.sqrt(max(row[signal.events or signal.part], 1))
        too_low = (
            signal.two_sided and value + std_error < median - multiplier * lower_spread
        )
        return too_low or value - std_error > median + multiplier * upper_spread

    expected = {
        r[0]: not any(is_outlier(results[r[0]], r[2:], s) for s in QUALITY_SIGNALS)
        for r in rows
    }
    assert 10 < list(expected.values()).count(False) < 100
    assert {doc_id: row.kept for doc_id, row in results.items()} == expected


def test_outlier_thresholds_follow_source_spread_without_size_cutoff(spark):
    rows = [
        (n, make_text_with_symbols(n, 9 + n % 3), "en", "narrow") for n in range(400)
    ]
    rows += [
        (400 + n, make_text_with_symbols(n, 10 * (n % 3)), "en", "wide")
        for n in range(400)
    ]
    rows += [
        (800 + n, with_pipe_separators(generate_text(n, 50)), "en", f"tables {n % 2}")
        for n in range(199)
    ]
    rows += [
        (-n, make_text_with_symbols(0, 60), "en", source)
        for n, source in ((1, "narrow"), (2, "wide"))
    ]
    rejected_df = evaluate_quality(make_documents_df(spark, rows)).filter("NOT kept")
    assert collect_sorted_rows(rejected_df.select("doc_id")) == [(-1,)]


def test_heavy_duplication_does_not_create_outliers(spark):
    rows = [(n, generate_text(n if n < 30 else 0, 100)) for n in range(200)]
    assert evaluate_quality(make_documents_df(spark, rows)).filter("NOT kept").isEmpty()


def test_filter_returns_passing_rows_unchanged(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    expected = [
        row for row in docs.collect() if len(split_on_whitespace(row.text)) >= 10
    ]
    assert_same_rows(drop_low_quality(docs).collect(), expected)
    assert drop_low_quality(docs.limit(0)).collect() == []


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    rng = Random(2)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(700)]
    rows = [(0, n % 7, x) for n, x in enumerate(values)]
    df = frame(spark, rows, "all int, part int, x double")
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["all", "part"], "x"), ["all"]
    )
    ranks = {"low": 0.25, "median": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(merged_df, ["all"], ranks).first()
    for name, rank in ranks.items():
        assert estimates[name] == pytest.approx(
            sorted(values)[math.ceil(1000 * rank) - 1], rel=0.01
        )


def test_million_word_document_is_evaluated_in_near_linear_time(spark):
    docs = make_documents_df(
        spark, [(1, " ".join(str(n % 999_990) for n in range(1_000_000)))]
    )
    start_time = time.monotonic()
    assert collect_sorted_rows(
        evaluate_quality(docs).select("n_words", "n_repeat_words")
    ) == [(1_000_000, 20)]
    assert time.monotonic() - start_time < 120
