"""Test spaced-seed search against brute-force window comparison. All test data is synthetic."""

from itertools import combinations, product
from random import Random

import pytest

from reelbasket.llm import decontamination
from reelbasket.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    decontaminate,
    find_overlaps,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.tables import frame


def make_benchmark_df(spark, *items):
    return frame(spark, items, "item_id long, text string")


def reference_overlaps(texts, items):
    windows = [
        (item[offset : offset + 13], item_id)
        for item_id, item in enumerate(items)
        for offset in range(max(len(item) - 12, 1))
    ]
    best_matches = {}
    for (doc_id, text), (window, item_id) in product(enumerate(texts), windows):
        for start in range(len(text) - len(window) + 1):
            match = (sum(a != b for a, b in zip(text[start:], window)), item_id)
            if match[0] <= 3 * len(window) // 13:
                span = (doc_id, start, start + len(window))
                best_matches[span] = min(match, best_matches.get(span, match))
    return [(*span, *match) for span, match in best_matches.items()]


def make_input_dfs(spark, texts, items):
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    return docs, make_benchmark_df(spark, *enumerate(map(" ".join, items)))


@pytest.mark.parametrize("most_windows", [3, 64])
def test_overlaps_match_brute_force(shuffling_spark, monkeypatch, most_windows):
    monkeypatch.setattr(decontamination, "_MOST_WINDOWS_PER_SEED", most_windows)
    rng = Random(3)
    texts = [rng.choices("abc", k=rng.randint(1, 60)) for _ in range(40)]
    items = [
        rng.choices("abc", k=k) for k in (*range(1, 14), *range(3, 9), 20, 35, 60, 60)
    ]
    expected = reference_overlaps(texts, items)
    assert {end - start for _, start, end, *_ in expected} >= {*range(1, 11), 13}
    assert_same_rows(
        find_overlaps(*make_input_dfs(shuffling_spark, texts, items)).collect(),
        expected,
    )


@pytest.mark.parametrize("stem_words", [6, 10])
def test_candidate_pairs_scale_linearly_with_shared_stem(spark, stem_words):
    def make_text(seed):
        unique_words = [f"{seed}w{i}" for i in range(12)]
        return [
            *unique_words[:5],
            *generate_text("stem", stem_words).split(),
            f"topic{seed % 3}",
            *unique_words[5:],
        ]

    def count_candidate_pairs(n):
        texts = map(make_text, range(2 * n))
        items = map(make_text, range(n))
        return decontamination._build_candidate_pairs(
            *make_input_dfs(spark, texts, items), SpacedSeeds()
        ).count()

    assert count_candidate_pairs(600) <= 2.2 * count_candidate_pairs(300)
    texts = [*map(make_text, range(1, 30))]
    items = [*map(make_text, range(25, 90))]
    overlaps = find_overlaps(*make_input_dfs(spark, texts, items)).collect()
    assert_same_rows(overlaps, reference_overlaps(texts, items))


def test_detects_short_items_and_unsegmented_scripts(spark):
    chinese = "下列哪一位作家写了这部关于河流与村庄的长篇小说？"
    ten_words = generate_text("ten", 10)
    items = ["Who wrote Rivers and Villages?", chinese, ten_words]
    rows = [
        (
            0,
            f"{generate_text(0, 20)}. who wrote 'Rivers and Villages' {generate_text(1, 20)}",
        ),
        (1, f"问题abc{chinese.replace('河', '海')}答案如下"),
        (
            2,
            f"{generate_text(2, 20)} {ten_words.replace(ten_words.split()[4], 'changed')}",
        ),
        (3, "Who wrote this and that? 这部小说很长。"),
    ]
    result_df = detect_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, *enumerate(items))
    )
    assert collect_sorted_rows(result_df) == [
        (0, True, 5, 0, 0),
        (1, True, 23, 0, 1),
        (2, True, 10, 1, 2),
        (3, False, 0, None, None),
    ]


def test_matches_with_three_substitutions_but_not_four(spark):
    item = generate_text("item", 13).split()
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = (
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    )
    benchmark = make_benchmark_df(spark, (7, " ".join(item)))
    result_df = detect_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark
    )
    assert collect_sorted_rows(result_df) == [
        (n, True, 13, 3, 7) if len(positions) == 3 else (n, False, 0, None, None)
        for n, positions in enumerate(substitutions)
    ]


def test_handles_case_punctuation_and_short_items(spark):
    long_item = generate_text("long item", 30)
    short_item = generate_text("short item", 7)
    rows = [
        (
            1,
            f"{generate_text(1, 20)} “{long_item.upper().replace(' ', ',\n')}” {generate_text(2, 20)}",
        ),
        (2, f"{generate_text(3, 20)} {short_item}"),
        (3, f"{generate_text(4, 20)} {short_item.rpartition(' ')[0]}"),
        (4, "Only four words here!"),
    ]
    items = [(2, long_item), (1, long_item), (None, short_item)]
    items += [(4, "only four words here"), (5, None), (6, "")]
    assert collect_sorted_rows(
        detect_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, *items)
        )
    ) == [
        (1, True, 30, 0, 1),
        (2, True, 7, 0, None),
        (3, False, 0, None, None),
        (4, True, 4, 0, 4),
    ]


def test_decontaminate_drops_only_contaminated_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    leaks = [generate_text("repeated", 40), generate_text("long", 60_000)[-150:]]
    benchmark = make_benchmark_df(spark, *enumerate(leaks))
    clean_rows = [
        row
        for row in docs.collect()
        if not any(leak in (row.text or "") for leak in leaks)
    ]
    assert_same_rows(decontaminate(docs, benchmark).collect(), clean_rows)
    assert detect_contamination(docs, benchmark).filter("contaminated").count() == 5
    assert decontaminate(docs, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert detect_contamination(docs.limit(0), benchmark).collect() == []


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("11111",))
