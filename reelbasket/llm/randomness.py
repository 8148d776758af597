"""Statistical tests of whether tokens were drawn uniformly from the alphabet of their encoding.

Uses the classical randomness tests (Knuth, The Art of Computer Programming, section 3.3.2): symbol
frequency, symbol group frequency, runs, and serial correlation. Their p-values are combined with
Fisher's method. Every test is based on additive statistics, so many tokens can be processed
together and a long token, such as an embedded image, can be processed block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from reelbasket.llm.workers import lengths_to_offsets, positions_in_runs


@dataclass(frozen=True)
class Encoding:
    """An alphabet used to encode secret keys.

    Non-random tokens (words, names and paths) fail the tests more clearly as they get longer.
    ``drift`` sets how fast their expected score grows with length; see :func:`compute_margins`.
    """

    name: str
    alphabet: str
    drift: float


# Ordered by alphabet size: a token gets the first encoding that contains all its symbols. Drift
# values come from source code identifiers, rounded down. Decimal and hexadecimal tokens are not
# words, so their drift values represent padded and sequential numbers.
ENCODINGS = (
    Encoding("decimal", digits, 1.0),
    Encoding("hex", digits + "abcdef", 1.5),
    Encoding("upper_hex", digits + "ABCDEF", 1.5),
    Encoding("lower_letters", ascii_lowercase, 0.6),
    Encoding("upper_letters", ascii_uppercase, 0.6),
    Encoding("base32", ascii_uppercase + "234567", 0.75),
    Encoding("lower_base32", ascii_lowercase + "234567", 0.75),
    Encoding("base36", digits + ascii_lowercase, 0.75),
    Encoding("upper_base36", digits + ascii_uppercase, 0.75),
    Encoding("letters", ascii_letters, 1.05),
    Encoding(
        "base58", "".join(c for c in digits + ascii_letters if c not in "0OIl"), 0.95
    ),
    Encoding("base62", digits + ascii_letters, 0.95),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/", 1.35),
    Encoding("base64url", ascii_uppercase + ascii_lowercase + digits + "-_", 1.4),
)
ALPHABET_SIZES = np.array([len(encoding.alphabet) for encoding in ENCODINGS])

_DRIFTS = np.array([encoding.drift for encoding in ENCODINGS])
# Up to this length, the tests cannot distinguish non-random tokens from random ones.
_DRIFT_ONSET_LENGTH = 10
_NON_RANDOM_STDDEV = 1.1
_MIN_P_VALUE = 1e-300
_BLOCK_SYMBOLS = 1 << 16

# Per token: symbol, group and character class counts, class transition count, and serial covariance.
_SymbolStats = tuple[np.ndarray, ...]


def infer_encodings(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each token's index in :data:`ENCODINGS`, given the concatenated token bytes."""
    encoding_masks = np.bitwise_and.reduceat(
        _ENCODING_MASK_BY_BYTE[symbols], lengths_to_offsets(lengths)[:-1]
    )
    return np.bitwise_count((encoding_masks & -encoding_masks) - 1).astype(np.int64)


def compute_p_values(
    symbols: np.ndarray, lengths: np.ndarray, encodings: np.ndarray
) -> np.ndarray:
    """Return p-values with one row per test and one column per token.

    The rows are symbol frequency, group frequency, runs, and serial correlation. Tokens must have
    at least three symbols.
    """
    offsets = lengths_to_offsets(lengths)
    split_indices = np.flatnonzero(np.diff(offsets[1:] // _BLOCK_SYMBOLS)) + 1
    return np.hstack(
        [
            _run_randomness_tests(
                symbols, offsets[first : last + 1], encodings[first:last]
            )
            for first, last in pairwise([0, *split_indices, len(lengths)])
        ]
    )


def _run_randomness_tests(
    symbols: np.ndarray, offsets: np.ndarray, encodings: np.ndarray
) -> np.ndarray:
    blocks = pairwise(
        [offsets[0], *range(offsets[0], offsets[-1], _BLOCK_SYMBOLS)[1:], offsets[-1]]
    )
    block_stats = (
        _compute_symbol_stats(symbols, offsets, encodings, *block) for block in blocks
    )
    symbol_counts, group_counts, class_counts, n_transitions, covariance = reduce(
        _merge_symbol_stats, block_stats
    )
    n = np.diff(offsets).astype(float)
    size = ALPHABET_SIZES[encodings]
    return np.stack(
        (
            _symbol_uniformity_p_value(symbol_counts, n, size),
            _group_uniformity_p_value(group_counts, _GROUP_PROBABILITIES[encodings], n),
            _runs_test_p_value(class_counts, n_transitions, n),
            2
            * normal_upper_tail(
                np.abs(covariance) / ((size**2 - 1) / 12 * np.sqrt(n - 1))
            ),
        )
    )


def _compute_symbol_stats(
    symbols: np.ndarray,
    offsets: np.ndarray,
    encodings: np.ndarray,
    start: int,
    end: int,
) -> _SymbolStats:
    """Compute partial per-token statistics for the block ``symbols[start:end]``.

    An adjacent pair is counted in the block that contains its second symbol.
    """
    token_indices = np.repeat(
        np.arange(len(encodings)), np.diff(np.clip(offsets, start, end))
    )
    pair_indices = np.flatnonzero(np.arange(start, end) > offsets[token_indices])
    encoding = encodings[token_indices]
    current = encoding, symbols[start:end]
    previous = encoding[pair_indices], symbols[start + pair_indices - 1]

    def count_labels(labels: np.ndarray, n_labels: int) -> np.ndarray:
        counts = np.bincount(
            token_indices * n_labels + labels, minlength=len(encodings) * n_labels
        )
        return counts.reshape(-1, n_labels).astype(float)

    def sum_over_pairs(terms: np.ndarray) -> np.ndarray:
        return np.bincount(token_indices[pair_indices], terms, len(encodings))

    values = _VALUE[current]
    classes = _KIND[current]
    mean = (ALPHABET_SIZES[encoding[pair_indices]] - 1) / 2
    return (
        count_labels(values, ALPHABET_SIZES.max()),
        count_labels(_GROUP[current], _GROUP_PROBABILITIES.shape[1]),
        count_labels(classes, _KIND.max() + 1),
        sum_over_pairs(classes[pair_indices] != _KIND[previous]),
        sum_over_pairs((values[pair_indices] - mean) * (_VALUE[previous] - mean)),
    )


def _merge_symbol_stats(first: _SymbolStats, second: _SymbolStats) -> _SymbolStats:
    return tuple(map(np.add, first, second))


def combine_p_values(p_values: np.ndarray) -> np.ndarray:
    """Combine each column of p-values into a z-score using Fisher's method.

    The score is approximately standard normal for a random token.
    """
    return _chi_squared_to_z_score(
        -2 * np.log(np.maximum(p_values, _MIN_P_VALUE)).sum(axis=0), 2 * len(p_values)
    )


def compute_margins(
    scores: np.ndarray, lengths: np.ndarray, encodings: np.ndarray
) -> np.ndarray:
    """Return how many standard deviations each score is below the non-random baseline.

    The baseline is the expected score of a non-random token with the same length and encoding.
    """
    expected_scores = _DRIFTS[encodings] * np.sqrt(
        np.maximum(lengths - _DRIFT_ONSET_LENGTH, 0)
    )
    return (expected_scores - scores) / _NON_RANDOM_STDDEV


def normal_upper_tail(scores: np.ndarray) -> np.ndarray:
    """Return the standard normal survival function, ``P(Z > score)``, for each score."""
    return np.vectorize(math.erfc, otypes=[float])(scores / math.sqrt(2)) / 2


def _symbol_uniformity_p_value(
    counts: np.ndarray, n: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return the p-value of Pearson's chi-squared test on symbol frequencies.

    Keys are short, so the null distribution is fitted to the statistic's first three exact moments.
    """
    statistic = size / n * np.square(counts).sum(axis=1) - n
    variance = 2 * (size - 1) * (n - 1) / n
    scale = (2 * n + size - 6) / (2 * n)
    dof = variance / (2 * scale**2)
    return normal_upper_tail(
        _chi_squared_to_z_score(dof + (statistic - (size - 1)) / scale, dof)
    )


def _group_uniformity_p_value(
    counts: np.ndarray, probabilities: np.ndarray, n: np.ndarray
) -> np.ndarray:
    expected = probabilities * n[:, None]
    statistic = (
        np.square(counts - expected) / np.where(probabilities > 0, expected, 1)
    ).sum(axis=1)
    return normal_upper_tail(
        _chi_squared_to_z_score(statistic, np.count_nonzero(probabilities, axis=1) - 1)
    )


def _runs_test_p_value(
    counts: np.ndarray, n_transitions: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return the two-sided multiclass runs test p-value, given the class counts (Mood, 1940)."""
    squares, cubes = (np.power(counts, power).sum(axis=1) for power in (2, 3))
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n**2 * (n - 1)
    )
    deviation = np.abs(n_transitions - (n - squares / n))
    return 2 * normal_upper_tail(
        deviation / np.sqrt(np.where(variance > 0, variance, 1))
    )


def _chi_squared_to_z_score(
    chi_squared: np.ndarray, dof: np.ndarray | int
) -> np.ndarray:
    """Convert to a z-score with the cube root normal approximation (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return (np.cbrt(chi_squared / dof) - (1 - variance)) / np.sqrt(variance)


def _case_flags(symbol: str) -> tuple[bool, ...]:
    return symbol.isdigit(), symbol.isupper(), symbol.islower()


def _group(symbol: str, alphabet: str) -> Hashable:
    """Return the symbol's group for the group frequency test.

    The groups are digits, punctuation, and the vowels and consonants of each case. A digit-only
    alphabet is split into low and high digits.
    """
    return (
        symbol < "5"
        if alphabet.isdigit()
        else (_case_flags(symbol), symbol.lower() in "aeiou")
    )


def _classify_symbol(symbol: str, alphabet: str) -> Hashable:
    """Return the symbol's character class: digit, punctuation, uppercase or lowercase.

    Falls back to :func:`_group` if the alphabet has only one class.
    """
    return (
        _case_flags(symbol)
        if len(set(map(_case_flags, alphabet))) > 1
        else _group(symbol, alphabet)
    )


def _build_label_table(label: Callable[[str, str], Hashable]) -> np.ndarray:
    """Build a lookup table of label ids by encoding and byte, with -1 outside the alphabet."""
    table = np.full((len(ENCODINGS), 256), -1)
    for row, encoding in zip(table, ENCODINGS):
        label_ids = {}
        for symbol in encoding.alphabet:
            row[ord(symbol)] = label_ids.setdefault(
                label(symbol, encoding.alphabet), len(label_ids)
            )
    return table


_VALUE, _GROUP, _KIND = map(
    _build_label_table, (lambda symbol, _: symbol, _group, _classify_symbol)
)
_ENCODING_MASK_BY_BYTE = ((1 << np.arange(len(ENCODINGS))) @ (_VALUE >= 0)).astype(
    np.int32
)
_GROUP_PROBABILITIES = np.array(
    [
        np.bincount(row[row >= 0], minlength=_GROUP.max() + 1) / (row >= 0).sum()
        for row in _GROUP
    ]
)
