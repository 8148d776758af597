"""Detect and redact credentials using known patterns and randomness tests.

Every long token is a candidate and is tested with :mod:`randomness` in its inferred encoding.
Passing is not sufficient, because a corpus contains millions of long words and names, and the
shorter ones often pass by chance. A token is reported if a non-random token of the same length is
unlikely to score as well. The threshold is fitted on the whole corpus, per encoding and length
band, to control the false discovery rate (Benjamini and Hochberg, 1995; Storey et al., 2004).

The texts are read twice and never shuffled. Only candidate hashes are shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.llm import randomness
from reelbasket.llm.expressions import id_and_text
from reelbasket.llm.personal_data import Span, redacted
from reelbasket.llm.workers import (
    Batches,
    lengths_to_offsets,
    byte_runs,
    map_batches,
    split_text_batches,
    utf8_bytes,
    utf8_strings,
)

# Known credential patterns, each with the minimum length of its ``value`` capture group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
MIN_SYMBOLS = 16
MIN_BITS = 64

# Tokens scoring above this fail the randomness tests, as do about 1 in 5,000 random tokens.
_WORST_SCORE = 4.0
# Margins are quantized into levels of 1/20 standard deviation. Levels above the top one need not be
# distinguished, so they are clipped.
_LEVELS_PER_DEVIATION, _TOP_LEVEL = 20, 200
_SLICE_BYTES = 1 << 20
_TOKEN_BYTE_MASKS = [
    np.isin(np.arange(256), list(f"{ascii_letters}{digits}{punctuation}".encode()))
    for punctuation in ("", "+/", "-_")
]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Cutoffs:
    """Minimum level to report per (encoding index, length band); ``elsewhere`` is the default."""

    by_stratum: Mapping[tuple[int, int], int]
    elsewhere: int


def find_secrets(
    docs: DataFrame, cutoffs: Cutoffs | None = None, redact: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then :data:`PATTERNS` order.

    Matches of a pattern are leftmost and non-overlapping, and are dropped if the value is too
    short. Random tokens are reported as ``random_<encoding>`` unless contained in another span.
    Offsets are in code points. If ``redact`` is set, the redacted ``text`` column is appended.

    If ``cutoffs`` is omitted, it is fitted on ``docs``. If the given cutoffs do not cover a token's
    encoding and length, no multiple testing correction is applied to it. Tokens shorter than
    :data:`MIN_SYMBOLS` symbols or :data:`MIN_BITS` bits are statistically indistinguishable from
    words and are only detected by the known patterns.

    Null and empty texts have no spans. Very long texts and tokens are tested without truncation,
    using about 20 bytes of memory per character. Null ids and duplicate rows are scanned normally,
    identical tokens get the same result, other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    if redact:
        schema += ", text string"
    scan = partial(_scan, fit_cutoffs(docs) if cutoffs is None else cutoffs, redact)
    return map_batches(docs.select(id_and_text()), scan, schema)


def fit_cutoffs(docs: DataFrame, max_fdr: float = 0.05) -> Cutoffs:
    """Fit cutoffs that limit the false discovery rate (FDR) to ``max_fdr``.

    Candidates are deduplicated across the corpus, so duplicate texts do not affect the result. The
    driver collects one count per encoding, band and level, regardless of corpus size.
    """
    if not 0 < max_fdr < 1:
        raise ValueError(f"A share must lie between 0 and 1, got {max_fdr}.")
    group_cols = ["encoding", "band", "level"]
    schema = "token string, encoding long, band long, level long"
    candidates = map_batches(docs.select(id_and_text()), _list_candidates, schema)
    counts = (
        candidates.select(F.xxhash64("token"), *group_cols)
        .distinct()
        .groupBy(group_cols)
        .count()
    )
    histograms = defaultdict(lambda: np.zeros(_TOP_LEVEL + 1))
    for encoding, band, level, count in counts.collect():
        histograms[encoding, band][level] = count
    return Cutoffs(
        {
            stratum: _compute_fdr_cutoff(histogram, max_fdr)
            for stratum, histogram in histograms.items()
        },
        elsewhere=_compute_fdr_cutoff(np.bincount([_TOP_LEVEL]), max_fdr),
    )


def _compute_fdr_cutoff(histogram: np.ndarray, max_fdr: float) -> int:
    """Compute the cutoff level with the Benjamini-Hochberg step-up procedure.

    At least half of all non-random tokens are at level 0, which bounds their total count.
    """
    n_non_random = min(2 * (histogram[0] + 1), histogram.sum())
    levels = np.arange(len(histogram))
    expected_false_positives = n_non_random * randomness.normal_upper_tail(
        levels / _LEVELS_PER_DEVIATION
    )
    n_reported = np.maximum(np.cumsum(histogram[::-1])[::-1], 1)
    within_fdr = (expected_false_positives <= max_fdr * n_reported) & (levels > 0)
    return int(levels[within_fdr].min(initial=_TOP_LEVEL))


@dataclass(frozen=True)
class _Candidates:
    """Scored candidate tokens, with their byte offsets in the concatenated texts."""

    tokens: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    encodings: np.ndarray
    bands: np.ndarray
    levels: np.ndarray


def _score_candidates(data: np.ndarray, offsets: np.ndarray) -> _Candidates:
    """Score tokens with and without punctuation, since a key may follow a prefix or end a path."""
    runs = [
        np.column_stack(_find_long_runs(byte_mask[data], offsets))
        for byte_mask in _TOKEN_BYTE_MASKS
    ]
    starts, ends = np.unique(np.concatenate(runs), axis=0).T
    lengths = ends - starts
    text = data.tobytes()
    byte_ranges = zip(starts.tolist(), ends.tolist())
    symbols = np.frombuffer(
        b"".join(text[start:end] for start, end in byte_ranges), np.uint8
    )

    encodings = randomness.infer_encodings(symbols, lengths)
    scores = randomness.combine_p_values(
        randomness.compute_p_values(symbols, lengths, encodings)
    )
    margins = np.where(
        scores <= _WORST_SCORE,
        randomness.compute_margins(scores, lengths, encodings),
        0,
    )
    levels = np.clip(margins * _LEVELS_PER_DEVIATION, 0, _TOP_LEVEL).astype(np.int64)
    bands = np.log2(np.square(lengths, dtype=float)).astype(np.int64)

    has_min_bits = lengths * np.log2(randomness.ALPHABET_SIZES[encodings]) >= MIN_BITS
    tokens = (
        utf8_strings(symbols, lengths_to_offsets(lengths))
        .filter(has_min_bits)
        .cast(pa.string())
    )
    return _Candidates(
        tokens,
        *(values[has_min_bits] for values in (starts, ends, encodings, bands, levels)),
    )


def _find_long_runs(
    is_token_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = byte_runs(is_token_byte, offsets)
    long_enough = ends - starts >= MIN_SYMBOLS
    return starts[long_enough], ends[long_enough]


def _list_candidates(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        candidates = _score_candidates(*utf8_bytes(batch["text"]))
        columns = [
            candidates.tokens,
            candidates.encodings,
            candidates.bands,
            candidates.levels,
        ]
        yield pa.record_batch(columns, ["token", "encoding", "band", "level"])


def _scan(cutoffs: Cutoffs, redact: bool, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        texts = batch["text"]
        spans = [[] for _ in range(len(texts))]
        for row, span in (
            *_find_pattern_spans(texts),
            *_find_random_token_spans(texts, cutoffs),
        ):
            spans[row].append(span)
        spans = [_drop_nested_tokens(row_spans) for row_spans in spans]
        columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        if redact:
            columns["text"] = pa.array(
                map(redacted, texts.to_pylist(), spans), pa.string()
            )
        yield pa.record_batch(columns)


def _find_pattern_spans(texts: pa.Array) -> Iterable[tuple[int, Span]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match["value"]) >= min_length:
                    yield row, Span(kind, *match.span())


def _find_random_token_spans(
    texts: pa.Array, cutoffs: Cutoffs
) -> Iterable[tuple[int, Span]]:
    data, offsets = utf8_bytes(texts)
    candidates = _score_candidates(data, offsets)
    strata = zip(candidates.encodings.tolist(), candidates.bands.tolist())
    meets_cutoff = candidates.levels >= [
        cutoffs.by_stratum.get(stratum, cutoffs.elsewhere) for stratum in strata
    ]
    starts = candidates.starts[meets_cutoff]
    ends = candidates.ends[meets_cutoff]

    rows = np.searchsorted(offsets, starts, "right") - 1
    count_continuations_before = np.flatnonzero(data & 0xC0 == 0x80).searchsorted
    base_offsets = (
        offsets[rows]
        + count_continuations_before(starts)
        - count_continuations_before(offsets[rows])
    )
    matches = np.column_stack(
        (
            rows,
            candidates.encodings[meets_cutoff],
            starts - base_offsets,
            ends - base_offsets,
        )
    )
    for row, encoding, start, end in matches.tolist():
        yield row, Span(f"random_{randomness.ENCODINGS[encoding].name}", start, end)


def _drop_nested_tokens(spans: list[Span]) -> list[Span]:
    """Sort the spans and drop random tokens contained in another span."""

    def sort_key(span: Span) -> tuple[int, ...]:
        return (span.start,) if span.kind in PATTERNS else (span.start, -span.end)

    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=sort_key):
        if span.kind in PATTERNS or span.end > max_end:
            filtered_spans.append(span)
            max_end = max(max_end, span.end)
    return filtered_spans
