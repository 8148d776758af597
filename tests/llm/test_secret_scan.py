"""Compare the secret scanner with reference statistics. All keys and passwords are fake."""

import math
import re
from base64 import b64encode
from collections import Counter
from itertools import pairwise, permutations, product
from random import Random
from statistics import NormalDist, fmean, pstdev

import numpy as np
import pyarrow as pa
import pytest

from reelbasket.llm import randomness, secret_scan
from reelbasket.llm.randomness import ENCODINGS
from reelbasket.llm.secret_scan import Cutoffs, find_secrets, fit_cutoffs
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.memory import measure_peak_memory

ALPHABETS = {encoding.name: encoding.alphabet for encoding in ENCODINGS}
NAME_PARTS = """
    get set user account request handler stream table column value index default session manager
    factory builder record batch reader writer config option result error message listener update
""".split()


def key(seed, encoding, length):
    return "".join(
        Random(f"{seed}{encoding}{length}").choices(ALPHABETS[encoding], k=length)
    )


def run_randomness_tests(tokens):
    symbols = np.frombuffer("".join(tokens).encode(), np.uint8)
    lengths = np.array([len(token) for token in tokens])
    encodings = randomness.infer_encodings(symbols, lengths)
    encoding_names = [ENCODINGS[i].name for i in encodings]
    return encoding_names, randomness.compute_p_values(symbols, lengths, encodings)


def reference_known_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_identifiers(count):
    rng = Random(6)
    styles = [
        "".join,
        "_".join,
        "/".join,
        lambda parts: "_".join(parts).upper(),
        lambda parts: "".join(map(str.capitalize, parts)),
        lambda parts: "".join(map(str.capitalize, parts)) + str(rng.randrange(100)),
    ]
    return [
        rng.choice(styles)(rng.sample(NAME_PARTS, rng.randint(3, 7)))
        for _ in range(count)
    ]


def find_flagged_tokens(spark, tokens, cutoffs=None):
    docs = make_documents_df(
        spark, [(n, f"é {token} and more") for n, token in enumerate(tokens)]
    )
    return {
        tokens[row.doc_id] for row in find_secrets(docs, cutoffs).collect() if row.spans
    }


def test_known_secret_formats_match_regex_reference(spark):
    rng = Random(7)
    fragments = [
        *(
            "password",
            "PassWD",
            "secret",
            "ſecret",
            "toKen",
            "token",
            "API_KEY",
            "apikey",
        ),
        *(
            " ",
            "  ",
            ":",
            "=",
            " = ",
            '"',
            "'",
            "\n",
            "🎬",
            "a.b-c",
            "x",
            "AKIA",
            "AKIA",
        ),
        *("0123456789ab", "abcdef01234", "ABCD1234", "ABCD123"),
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(600)
    ] + EDGE_CASE_ROWS
    actual = [
        (doc_id, [span for span in spans if span.kind in secret_scan.PATTERNS])
        for doc_id, spans in find_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(row[0], reference_known_secret_spans(row[1] or "")) for row in rows]
    )
    assert {span.kind for _, spans in actual for span in spans} == set(
        secret_scan.PATTERNS
    )


def test_infers_smallest_matching_encoding():
    assert run_randomness_tests(list(ALPHABETS.values()))[0] == list(ALPHABETS)


def test_runs_and_correlation_p_values_match_enumerated_moments():
    def two_sided_p_value(value, population):
        return 2 * NormalDist().cdf(
            -abs(value - fmean(population)) / pstdev(population)
        )

    def count_transitions(token):
        return sum(
            a != b for a, b in pairwise((c.isdigit(), c.isupper()) for c in token)
        )

    def covariance(token):
        return sum((int(a) - 4.5) * (int(b) - 4.5) for a, b in pairwise(token))

    _, p_values = run_randomness_tests(["xyzQR07", "1290"])
    assert p_values[2, 0] == pytest.approx(
        two_sided_p_value(2, list(map(count_transitions, permutations("xyzQR07"))))
    )
    all_covariances = list(map(covariance, product("0123456789", repeat=4)))
    assert p_values[3, 1] == pytest.approx(
        two_sided_p_value(covariance("1290"), all_covariances)
    )


def test_uniformity_p_values_match_simulation():
    tokens = [key(n, "base62", 24) for n in range(20_000)]
    sum_squares = np.array(
        [sum(n * n for n in Counter(token).values()) for token in tokens]
    )
    encoding_names, p_values = run_randomness_tests(tokens)
    for i in [i for i in range(300) if encoding_names[i] == "base62"]:
        p_lower = np.mean(sum_squares > sum_squares[i])
        p_upper = np.mean(sum_squares >= sum_squares[i])
        assert p_lower - 0.005 <= p_values[0, i] <= p_upper + 0.005


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_token_rejection_rate_matches_significance_level(encoding):
    _, p_values = run_randomness_tests([key(n, encoding, 64) for n in range(3_000)])
    assert np.mean(p_values < 0.05, axis=1) == pytest.approx(0.05, abs=0.025)


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("a77a7aa7a777a7a77a777a7a7a77a777", 0),
        ("qwzrtkxmvbnhgfdlpsjcQ7", 1),
        ("QWZRTKXAEVBNqwzrtkxaevbn0841", 2),
        ("0123456789abcdefedcba9876543210", 3),
    ],
)
def test_each_randomness_test_detects_a_pattern_another_misses(token, test):
    p_values = run_randomness_tests([token])[1][:, 0]
    assert p_values[test] < 0.001 and p_values.max() > 0.1


def test_detects_keys_among_identifiers_with_few_false_positives(spark):
    key_formats = [
        ("hex", 20),
        ("upper_hex", 32),
        ("base32", 32),
        ("base36", 40),
        ("base58", 34),
    ]
    key_formats += [
        ("base62", 24),
        ("base62", 40),
        ("base64", 40),
        ("base64url", 43),
        ("base64", 2_000),
    ]
    keys_by_format = {
        key_format: {key(n, *key_format) for n in range(60)}
        for key_format in key_formats
    }
    all_keys = set().union(*keys_by_format.values())
    flagged = find_flagged_tokens(
        spark, [*sorted(all_keys), *generate_identifiers(6_000)]
    )
    assert all(len(flagged & keys) >= 54 for keys in keys_by_format.values())
    assert len(flagged - all_keys) <= 0.05 * len(flagged)


def test_identifiers_and_patterns_are_not_flagged_even_when_duplicated(spark):
    patterns = [
        "AB" * 20,
        "0" * 18 + "A1",
        ALPHABETS["base64"],
        "4539148803436467",
        "-" * 80,
    ]
    tokens = [*generate_identifiers(3_000), *patterns, *["maxBlockSizeInMB"] * 3_000]
    assert find_flagged_tokens(spark, tokens) == set()


def test_cutoff_is_stricter_for_lengths_with_many_identifiers(spark):
    identifiers = [name for name in generate_identifiers(20_000) if len(name) < 23]
    tokens = [
        *identifiers,
        *(key(n, "letters", length) for n in range(5) for length in (20, 40)),
    ]
    cutoffs = fit_cutoffs(make_documents_df(spark, enumerate(tokens)))
    letters_index = list(ALPHABETS).index("letters")
    short_cutoff, long_cutoff = (
        level
        for (i, _), level in sorted(cutoffs.by_stratum.items())
        if i == letters_index
    )
    assert short_cutoff > 2 * long_cutoff
    unseen_keys = {key("later batch", "letters", 40), key("later batch", "base64", 80)}
    assert (
        find_flagged_tokens(spark, [*unseen_keys, *identifiers[:50]], cutoffs)
        == unseen_keys
    )


@pytest.mark.parametrize("seed", range(20))
def test_histogram_fdr_cutoff_matches_step_up_procedure(seed):
    rng = Random(seed)
    margins = [
        rng.gauss(rng.choice([0] * seed + [3]), 1) for _ in range(rng.randint(1, 400))
    ]
    levels = sorted(
        (max(0, math.floor(20 * margin)) for margin in margins), reverse=True
    )
    n_true_nulls = min(len(levels), 2 * (levels.count(0) + 1))
    significant_ranks = [
        rank
        for rank, level in enumerate(levels, 1)
        if level and NormalDist().cdf(-level / 20) <= 0.05 * rank / n_true_nulls
    ]
    cutoff = secret_scan._compute_fdr_cutoff(np.bincount(levels, minlength=201), 0.05)
    assert sum(level >= cutoff for level in levels) == max(significant_ranks, default=0)


def test_keys_with_prefixes_or_in_paths_are_redacted_once(spark):
    text = (
        f"🎬 export vendor_{key(1, 'base62', 48)} é\n"
        f"https://example.org/services/notifications/{key(2, 'upper_hex', 32)}, "
        f"Password: '{key(3, 'base62', 40)}'"
    )
    (row,) = find_secrets(make_documents_df(spark, [(1, text)]), redact=True).collect()
    assert [span.kind for span in row.spans] == [
        "random_base64url",
        "random_upper_hex",
        "assign",
    ]
    assert row.text == (
        "🎬 export [RANDOM_BASE64URL] é\n"
        "https://example.org/services/notifications/[RANDOM_UPPER_HEX], [ASSIGN]'"
    )


def test_handles_edge_case_rows_and_detects_secret_at_end_of_long_text(spark):
    long_text = f"{generate_text('long', 300_000)} {key(4, 'base64', 60)}"
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    expected_spans = [("random_base64", len(long_text) - 60, len(long_text))]
    assert_same_rows(
        find_secrets(docs).collect(),
        [*((row[0], []) for row in EDGE_CASE_ROWS), (1, expected_spans)],
    )
    assert find_secrets(docs.limit(0)).collect() == []
    assert collect_sorted_rows(
        find_secrets(docs.filter("text IS NULL"), redact=True)
    ) == [(-1, [], "")]


@pytest.mark.parametrize("block_symbols", [1, 7, 64, 1_000])
def test_p_values_are_independent_of_block_size(monkeypatch, block_symbols):
    tokens = [
        key(0, encoding, length)
        for encoding in ALPHABETS
        for length in (3, 16, 64, 300)
    ]
    _, expected = run_randomness_tests(tokens)
    monkeypatch.setattr(randomness, "_BLOCK_SYMBOLS", block_symbols)
    assert run_randomness_tests(tokens)[1].tolist() == expected.tolist()


def test_embedded_image_is_scanned_as_one_token_with_bounded_memory():
    image = b64encode(Random(8).randbytes(1_500_000)).decode()
    batch = pa.record_batch({"doc_id": [1], "text": [f"é {image}"]})
    output_batches = secret_scan._scan(Cutoffs({}, elsewhere=40), False, [batch])
    (result,), peak_bytes = measure_peak_memory(lambda: list(output_batches))
    assert result["spans"].to_pylist() == [
        [{"kind": "random_base64", "start": 2, "end": 2 + len(image)}]
    ]
    assert peak_bytes < 25 * len(image)
