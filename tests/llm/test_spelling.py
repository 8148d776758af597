"""Test spelling variants against a brute-force pairwise comparison, using synthetic words and typos."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbasket.llm import spelling
from reelbasket.llm.sorted_scan import find_pairs_one_edit_apart
from reelbasket.llm.spelling import (
    group_spelling_variants,
    find_similar_word_pairs,
    extract_word_occurrences,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.tables import frame


def one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_tokenize(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(counts, min_length=7, min_count=2, dominance=10):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {word: [] for word in counts}
    forms = {}
    for first, second in combinations(counts, 2):
        if one_edit_apart(first, second):
            neighbors[first].append(second)
            neighbors[second].append(first)
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= dominance * counts[word]:
            forms[word] = best

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def make_occurrences_df(spark, counts):
    counts_df = frame(spark, counts.items(), "word string, n int")
    return counts_df.withColumn(
        "form", F.explode(F.sequence(F.lit(1), "n"))
    ).repartition(3)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sets(st.text("ab\0🎬", max_size=5), min_size=1, max_size=60), min_size=1
    )
)
def test_scan_matches_brute_force_within_each_block(blocks):
    entries = [
        (block_id, word)
        for block_id, words in enumerate(blocks)
        for word in sorted(words)
    ]
    block_ids, words = zip(*entries)
    actual = find_pairs_one_edit_apart(words, np.diff(block_ids, prepend=-1) > 0)
    assert sorted(zip(*actual)) == [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if block_ids[i] == block_ids[j] and one_edit_apart(words[i], words[j])
    ]


@pytest.mark.parametrize(("min_length", "list_size"), [(7, 20_000), (7, 3), (0, 40)])
def test_variants_match_brute_force(shuffling_spark, min_length, list_size):
    rng = Random(5)
    words = {"".join(rng.choices("aaabbé", k=rng.randint(0, 10))) for _ in range(1_500)}
    counts = {word: rng.choice([1, 2, 2, 3, 19, 20, 30, 200]) for word in sorted(words)}
    variants_df = group_spelling_variants(
        make_occurrences_df(shuffling_spark, counts), min_length, list_size=list_size
    )
    expected = reference_variants(counts, min_length)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_same_rows(variants_df.collect(), expected)


def test_variants_handle_ties_thresholds_and_chains(spark):
    counts = {
        "spelling": 2,
        "spellinz": 20,
        "spellinà": 20,
        "spellling": 3,
        "speling": 1,
        None: 9,
    }
    assert collect_sorted_rows(
        group_spelling_variants(make_occurrences_df(spark, counts))
    ) == [
        ("spelling", "spellinz", "spellinz", 2, 3, 20),
        ("spellinz", None, "spellinz", 20, 2, None),
        ("spellinà", None, "spellinà", 20, 2, None),
        ("spellling", None, "spellling", 3, 1, None),
    ]
    chain = {"a" * (7 + step): 2**step for step in range(1, 13)}
    roots = group_spelling_variants(
        make_occurrences_df(spark, chain), dominance=2
    ).select("root")
    assert collect_sorted_rows(roots) == [("a" * 19,)] * 12


def test_words_with_same_prefix_and_suffix_are_split_into_bounded_blocks(spark):
    infixes = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    rows = [(f"start{infix}end", 2) for infix in infixes]
    vocabulary = frame(spark, rows, "word string, n long")
    block_sizes = (
        spelling._build_candidate_blocks(vocabulary, 500)
        .groupBy("head", "tail", "span")
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] <= 500
    for list_size in (500, 100_000):
        assert (
            find_similar_word_pairs(vocabulary, list_size).count()
            == len(infixes) * 4 * 9 // 2
        )


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    docs = make_documents_df(
        spark, [(1, "ÉCOLE's  Straße×2 naïve_Œuvre"), (None, "Go"), (3, None)]
    )
    assert collect_sorted_rows(extract_word_occurrences(docs)) == [
        (None, "go"),
        *((1, word) for word in ("naïve", "s", "straße×", "uvre", "École")),
    ]


def test_variants_handle_edge_case_rows_and_very_long_words(spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != -6] * 2
    rows += [(1, f"{'x' * 19_999}y{'x' * 20_000} " * 20)]
    docs = make_documents_df(spark, rows)
    counts = Counter(word for row in rows for word in reference_tokenize(row[1]))
    actual = group_spelling_variants(extract_word_occurrences(docs)).collect()
    assert_same_rows(actual, reference_variants(counts))
    assert [row.form_n for row in actual if row.word == "x" * 40_000] == [20]
    assert (
        group_spelling_variants(extract_word_occurrences(docs.limit(0))).collect() == []
    )


@pytest.mark.parametrize("min_length", [0, 3, 7])
def test_min_length_filters_only_short_words(spark, min_length):
    rng = Random(9)
    rows = [(n, "".join(rng.choices("aaabBÉéß 2Œ", k=200))) for n in range(50)]
    expected = [(n, word) for n, text in rows for word in reference_tokenize(text)]
    actual = extract_word_occurrences(
        make_documents_df(spark, rows), min_length=min_length
    ).collect()
    assert_same_rows(actual, [row for row in expected if len(row[1]) >= min_length])
