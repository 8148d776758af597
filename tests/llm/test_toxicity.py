"""Test passage search against brute force and the model on held-out text. Insults are synthetic."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelbasket.llm.passages import Lexicon, Tokens, find_maximal_segments
from reelbasket.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.tables import frame

INSULTS = ["grox", "snerd", "blatherskyte"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    rng = Random(seed)
    words = generate_text(seed, 60).split()
    for i in rng.sample(range(60), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def best_segments(scores, start, end):
    """Find the highest-scoring segment by brute force, then recurse on both sides of it."""
    spans = (
        (sum(scores[a:b]), a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    )
    score, a, b = max(spans, default=(0, 0, 0))
    if score <= 0:
        return []
    return [
        *best_segments(scores, start, a),
        (a, b - 1, score),
        *best_segments(scores, b, end),
    ]


def test_maximal_segments_match_brute_force():
    rng = Random(7)
    for _ in range(300):
        scores = [
            rng.uniform(0.1, 4) if rng.random() < 0.3 else -1.0 for _ in range(40)
        ]
        scores = [score * rng.uniform(0.5, 1.5) for score in scores]
        actual = find_maximal_segments(np.array(scores))
        expected = [
            (a, b, pytest.approx(score)) for a, b, score in best_segments(scores, 0, 40)
        ]
        assert [
            (segment.first, segment.last, segment.score) for segment in actual
        ] == expected


def test_passage_offsets_use_code_points():
    lexicon = Lexicon({"grox": 3.0, "énergu*": 2.0}, background=-1.0)
    texts = ["skipped", "🎬 “GROX”—a Énergumène! b c d e f grox", "", "gr", "ox groxy"]
    assert lexicon.passages(Tokens(pa.array(texts)[1:])).to_pylist() == [
        [
            {"start": 3, "end": 21, "log_odds": 4.0},
            {"start": 33, "end": 37, "log_odds": 3.0},
        ],
        [],
        [],
        [],
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    near_duplicates = [
        (n, f"{make_toxic_text(0)} {generate_text(n, 2)}") for n in range(400, 1_400, 5)
    ]
    labels = [(row[0], int(row[0] % 5 == 0)) for row in rows + near_duplicates]
    labels += [
        (None, 1),
        (1, None),
        (5, 0),
        (-1, 0),
        (-2, 1),
        (-8, 0),
        (-8, 0),
        (9_999, 1),
    ]
    docs = make_documents_df(spark, rows + near_duplicates + EDGE_CASE_ROWS)
    return train_toxicity_model(docs, frame(spark, labels, LABELS_SCHEMA))


def test_near_duplicates_do_not_mark_neutral_words_as_toxic(model):
    toxic_terms = (
        term for term, log_odds in model.lexicon.log_odds.items() if log_odds > 0
    )
    assert {term for term in toxic_terms if term.isalpha()} == set(INSULTS)


def test_log_odds_and_scores_match_manual_calculation(spark):
    texts = [
        f"{generate_text(n, 20)} {'ugh' if n % 4 == 0 else 'thx'}" for n in range(200)
    ]
    texts += ["ugh ugh"] * 4
    labels = [(n, int("ugh" in text)) for n, text in enumerate(texts)]
    docs = make_documents_df(spark, enumerate(texts))
    model = train_toxicity_model(
        docs, frame(spark, labels, LABELS_SCHEMA), min_novelty=0
    )
    n_clean, n_toxic = (
        1 + sum(len(set(texts[n].split())) for n, toxic in labels if toxic == label)
        for label in (0, 1)
    )
    prior = 1 / (n_clean + n_toxic)
    toxic = math.log(54 / n_toxic / prior + 1)
    clean = -math.log(150 / n_clean / prior + 1)
    assert [*map(model.lexicon.log_odds.get, ("ugh", "thx"))] == pytest.approx(
        [toxic, clean]
    )

    words = "ugh x ugh thx thx ugh x".split()
    scores = [
        {"ugh": toxic, "thx": clean}.get(word, model.lexicon.background)
        for word in words
    ]
    segments = best_segments(scores, 0, len(words))
    null_model = model.chance
    surprisals = [
        null_model.decay * x - math.log(null_model.rate * len(words))
        for *_, x in segments
    ]
    log_odds = model.intercept + model.slope * math.asinh(sum(surprisals))
    (row,) = model.score(make_documents_df(spark, [(1, " ".join(words))])).collect()
    assert len(row.passages) == len(segments) == 2
    assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-9)


def test_classifies_held_out_texts(spark, model):
    rows = [
        (n, make_toxic_text(n) if n % 2 else generate_text(n, 60))
        for n in range(2_000, 2_100)
    ]
    scored = model.score(make_documents_df(spark, rows)).collect()
    assert len(scored) == 100 and all(
        (row.score >= 0.7) == row.doc_id % 2 for row in scored
    )


def test_finds_all_passages_in_long_text(spark, model):
    text = f"Grox, you snerd! {generate_text(1, 50_000)} snerd of a blatherskyting grox"
    (row,) = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert row.score >= 0.7
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Grox, you snerd",
        "snerd of a blatherskyting grox",
    ]


def test_edge_case_rows_score_at_base_rate(spark, model):
    scored = model.score(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert_same_rows(scored, [(row[0], model.base_rate, []) for row in EDGE_CASE_ROWS])
    assert 0 < model.base_rate < 0.05
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, path) == model


def test_model_trained_on_empty_data_scores_one_half(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert math.isclose(
        model.score(make_documents_df(spark, [(1, "grox")])).first().score, 0.5
    )
