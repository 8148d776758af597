"""Detect and collapse consecutively repeated passages, such as spam or looping model output.

Runs are derived from the squares (tandem repeats) found by a word-level suffix automaton, so the
period length is unbounded. Every sufficiently short n-gram of a run occurs at least twice in it.
The automaton can therefore restart at any n-gram that is unique within its text, which skips
ordinary prose without missing a run.

Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.llm.expressions import id_and_text
from reelbasket.llm.suffix_automaton import find_periodic_suffixes
from reelbasket.llm.workers import (
    Batches,
    lengths_to_offsets,
    byte_runs,
    map_batches,
    split_text_batches,
    utf8_bytes,
    utf8_strings,
)

_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, text string"
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_MAX_WINDOW_SIZE = 9
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunRule:
    """A run must span at least ``min_length`` words and at least ``min_repeats`` periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_repeats < 2:
            raise ValueError(
                "A run has at least one word, and holds its period at least twice."
            )

    @property
    def window(self) -> int:
        """The window size, in words, at which every window of a run recurs one period away."""
        extra_words = math.ceil(
            self.min_length * (self.min_repeats - 2) / self.min_repeats
        )
        return min(extra_words + 1, _MAX_WINDOW_SIZE)


def collapse_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), separator: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``text`` with repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a word
    sequence that satisfies ``rule`` with its smallest ``period`` and cannot be extended in either
    direction. Runs may overlap or nest, and are sorted by ``start``, then ``period``. ``strongest``
    is the first run with the most repeats, or null. A word is dropped if it falls after the first
    period of any run containing it; ``n_dropped`` counts these words. The remaining words keep
    their leading whitespace unless a ``separator`` is given to join them.

    Null and empty texts have no runs and are returned as empty strings. Long texts are not
    truncated and need about 100 bytes of memory per word of their longest repeated range, or a few
    hundred if that range keeps recombining a small vocabulary. Null ids and duplicate rows get no
    special handling, other columns are ignored, and empty input produces empty output.
    """
    collapsed_df = map_batches(
        docs.select(id_and_text()), partial(_collapse_batches, rule, separator), _SCHEMA
    )
    return collapsed_df.withColumn(
        "strongest", F.aggregate("runs", F.get("runs", 0), _pick_more_repeated_run)
    )


def _pick_more_repeated_run(first: Column, second: Column) -> Column:
    has_more_repeats = (
        second["length"] * first["period"] > first["length"] * second["period"]
    )
    return F.when(has_more_repeats, second).otherwise(first)


def _collapse_batches(
    rule: RunRule, separator: str | None, batches: Batches
) -> Batches:
    for batch in split_text_batches(batches):
        data, byte_offsets = utf8_bytes(batch["text"])
        in_word = _IS_WORD_BYTE[data]
        word_starts, word_ends = byte_runs(in_word, byte_offsets)
        words = utf8_strings(data[in_word], lengths_to_offsets(word_ends - word_starts))
        word_offsets = np.searchsorted(word_starts, byte_offsets)

        sorted_runs = sorted(
            _find_periodic_runs(
                words.dictionary_encode().indices.to_numpy(), word_offsets, rule
            )
        )
        start, period, end = np.array(sorted_runs, np.int64).reshape(-1, 3).T
        run_offsets = np.searchsorted(start, word_offsets)
        relative_start = start - np.repeat(word_offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [relative_start, end - start, period], ["start", "length", "period"]
        )

        word_mask = _outside_ranges_mask(start + period, end, len(words))
        retained_offsets = lengths_to_offsets(word_mask)[word_offsets]
        if separator is None:
            byte_mask = _outside_ranges_mask(
                word_ends[start + period - 1], word_ends[end - 1], len(data)
            )
            texts = utf8_strings(
                data[byte_mask], lengths_to_offsets(byte_mask)[byte_offsets]
            )
        else:
            words_by_text = pa.LargeListArray.from_arrays(
                retained_offsets, words.filter(word_mask)
            )
            texts = pc.binary_join(words_by_text, pa.scalar(separator, words.type))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_offsets),
                "runs": pa.ListArray.from_arrays(run_offsets, runs),
                "n_dropped": np.diff(word_offsets - retained_offsets),
                "text": texts.cast(pa.string()),
            }
        )


def _find_periodic_runs(
    word_ids: np.ndarray, word_offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, period, end)`` for each run in a batch, using batch-wide word indices."""
    for range_start, range_end in _find_repeated_ranges(word_ids, word_offsets, rule):
        range_ids = word_ids[range_start:range_end].tolist()
        for start, end, period in find_periodic_suffixes(range_ids):
            can_extend = (
                end < len(range_ids) and range_ids[end] == range_ids[end - period]
            )
            if not can_extend and end - start >= max(
                rule.min_length, rule.min_repeats * period
            ):
                yield range_start + start, period, range_start + end


def _find_repeated_ranges(
    word_ids: np.ndarray, word_offsets: np.ndarray, rule: RunRule
) -> list[list[int]]:
    """Return the word ranges in which every window occurs at least twice in its text.

    Windows are compared by hash. A collision can only lengthen a range.
    """
    n_windows = max(len(word_ids) - rule.window + 1, 0)
    text_ids = np.repeat(
        np.arange(len(word_offsets) - 1, dtype=np.uint64), np.diff(word_offsets)
    )
    hashes = text_ids[:n_windows].copy()
    symbols = word_ids.astype(np.uint64)
    for offset in range(rule.window):
        hashes *= _HASH_MULTIPLIER
        hashes += symbols[offset : offset + n_windows]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    is_repeated[:n_windows] &= text_ids[:n_windows] == text_ids[rule.window - 1 :]
    ranges = np.column_stack(byte_runs(is_repeated, word_offsets)) + [
        0,
        rule.window - 1,
    ]
    return ranges[ranges[:, 1] - ranges[:, 0] >= rule.min_length].tolist()


def _outside_ranges_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions not covered by any range."""
    mask = np.ones(size, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        mask[start:end] = False
    return mask
