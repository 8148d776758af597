"""Find the maximal-scoring passages in texts from per-token log-odds.

A token is a lowercased run of letters and digits. A passage is a contiguous sequence of tokens
whose score cannot be increased by extending or trimming it.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbasket.llm.workers import lengths_to_offsets, utf8_bytes, utf8_strings

# Out-of-vocabulary words fall back to the log-odds of their longest stem in the lexicon.
STEM_LENGTHS = (6, 4)
STEM_MARKER = "*"

_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})
)


class Tokens:
    """Dictionary-encoded tokens for a batch of texts: token ``i`` is ``words[codes[i]]``.

    The tokens of text ``n`` range from ``bounds[n]`` to ``bounds[n + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self._text_bounds = utf8_bytes(texts)
        in_word = _word_byte_mask(data)
        continues_word = np.concatenate(([False], in_word)) & np.concatenate(
            (in_word, [False])
        )
        continues_word[self._text_bounds] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self._continuations = np.flatnonzero(data >> 6 == 0b10)
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

        tokens = utf8_strings(
            data[in_word], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = tokens.dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        self.words = lowercased.dictionary.cast(pa.string())
        self.codes = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]

    def characters(
        self, text_index: int, first_token: int, last_token: int
    ) -> tuple[int, int]:
        """Return the code point span of ``first_token`` through ``last_token`` within their text."""
        offsets = np.array(
            [
                self._text_bounds[text_index],
                self._starts[first_token],
                self._ends[last_token],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(self._continuations, offsets)
        return start - text_start, end - text_start


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` of words and marked stems. All other tokens default to ``background``."""

    log_odds: Mapping[str, float]
    background: float

    def passages(self, tokens: Tokens) -> pa.Array:
        """Return the ``start``, ``end`` and ``log_odds`` of every passage in each text."""
        scores = self._scores(tokens.words)[tokens.codes]
        hit_offsets = np.searchsorted(np.flatnonzero(scores > 0), tokens.bounds)
        passages_by_text = [[] for _ in range(len(hit_offsets) - 1)]
        for text_index in np.flatnonzero(np.diff(hit_offsets)):
            start, end = tokens.bounds[text_index : text_index + 2]
            passages_by_text[text_index] = [
                (
                    *tokens.characters(
                        text_index, start + segment.first, start + segment.last
                    ),
                    segment.score,
                )
                for segment in find_maximal_segments(scores[start:end])
            ]
        return pa.array(passages_by_text, _PASSAGES_TYPE)

    def _scores(self, words: pa.Array) -> np.ndarray:
        terms, values = self._columns
        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
        lookup_keys = [
            words,
            *(pc.binary_join_element_wise(stem, STEM_MARKER, "") for stem in stems),
        ]
        term_indices = pc.coalesce(*(pc.index_in(keys, terms) for keys in lookup_keys))
        return values.take(term_indices).fill_null(self.background).to_numpy()

    @cached_property
    def _columns(self) -> tuple[pa.Array, pa.Array]:
        terms = pa.array(list(self.log_odds), pa.string())
        return terms, pa.array(list(self.log_odds.values()), pa.float64())


class Segment(NamedTuple):
    """An inclusive token range with the cumulative score before (``low``) and after (``high``) it."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999)."""
    segments: list[Segment] = []
    # Link each segment to the nearest earlier one with a smaller ``low`` to shorten the search.
    skip_links: list[int] = []
    prefix_sums = np.append(0.0, np.cumsum(scores))
    hits = np.flatnonzero(scores > 0)
    for position in hits.tolist():
        sum_before, sum_after = prefix_sums[position : position + 2].tolist()
        candidate = Segment(position, position, sum_before, sum_after)
        prev_index = len(segments) - 1
        while prev_index >= 0:
            if segments[prev_index].low >= candidate.low:
                prev_index = skip_links[prev_index]
            elif segments[prev_index].high >= candidate.high:
                break
            else:
                candidate = segments[prev_index]._replace(last=position, high=sum_after)
                merge_index = prev_index
                prev_index = skip_links[prev_index]
                del segments[merge_index:], skip_links[merge_index:]
        segments.append(candidate)
        skip_links.append(prev_index)
    return segments


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a letter, digit or combining mark."""
    is_word_char = _build_word_char_table()
    mask = is_word_char[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    mask[non_ascii_indices] = is_word_char[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return mask


@cache
def _build_word_char_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LNM" for category in categories), bool)
