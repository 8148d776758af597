"""Filtering a large table by a set of integer keys before it is decoded or shuffled.

A plain join would read every row, and shuffle them all when there are too many keys to broadcast.
The keys are therefore first summarised in two bounded-size structures: ranges, which are pushed
down to the scan to skip files, row groups and pages, and a Bloom filter applied before the shuffle.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.runtime.staging import stage

KeyRange = tuple[int, int]

# Limit on the ranges pushed down to a scan, since a longer predicate costs more than it saves.
MAX_PUSHDOWN_RANGES = 64

_CELL_BITS = 12
_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
# Above this many keys per word, most rows would pass the Bloom filter.
_MAX_KEYS_PER_WORD = 32


class KeyFilter:
    """Filters rows by the ``key`` column of ``keys_df``, which is fully staged as :attr:`wanted`."""

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        self.wanted = stage(keys_df, lowest=F.min(key), highest=F.max(key))
        self._key = key

    def matching(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` matches one of the keys. Nulls never match."""
        keys = self.wanted.lookup.select(F.col(self._key).alias(column))
        return (
            self.likely(df, column).join(keys, column, "left_semi").select(*df.columns)
        )

    def likely(self, df: DataFrame, column: str) -> DataFrame:
        """Prefilter rows without a shuffle, keeping all matches and possibly false positives."""
        if not self.spans:
            return df.limit(0)
        in_range = filter_by_ranges(df, column, self.spans)
        if (
            self.wanted.is_small
            or self.wanted.rows > _MAX_KEYS_PER_WORD * _FILTER_WORDS
        ):
            return in_range
        word_index, bit_mask = self._place(column)
        might_contain = (word_index == F.col("_slot")) & (
            F.col("_word").bitwiseAND(bit_mask) == bit_mask
        )
        return in_range.join(F.broadcast(self._bloom_words), might_contain, "left_semi")

    @cached_property
    def spans(self) -> list[KeyRange]:
        """Sorted, inclusive ranges that cover all the keys, limited to a few thousand.

        Small key sets are represented exactly. Larger ones are grouped into equal-width buckets,
        and empty buckets are omitted.
        """
        min_key = self.wanted.metrics["lowest"]
        max_key = self.wanted.metrics["highest"]
        if min_key is None:
            return []
        needs_bucketing = self.wanted.rows > 1 << _CELL_BITS
        shift = (
            max((max_key - min_key).bit_length() - _CELL_BITS, 0)
            if needs_bucketing
            else 0
        )
        key = F.col(self._key)
        buckets = self.wanted.frame.groupBy(F.shiftright(key, shift)).agg(
            F.min(key), F.max(key)
        )
        ranges, next_bucket = [], None
        for bucket, bucket_min, bucket_max in sorted(buckets.dropna().collect()):
            ranges.append(
                (ranges.pop()[0] if bucket == next_bucket else bucket_min, bucket_max)
            )
            next_bucket = bucket + 1
        return ranges

    @cached_property
    def _bloom_words(self) -> DataFrame:
        word_index, bit_mask = self._place(self._key)
        words = self.wanted.frame.groupBy(word_index.alias("_slot")).agg(
            F.bit_or(bit_mask).alias("_word")
        )
        return stage(words).frame

    def _place(self, column: str) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and the mask of its three bits in that word."""
        hash_expr = f"xxhash64(CAST(`{column}` AS BIGINT))"
        n_words = min(self.wanted.rows // _KEYS_PER_WORD + 1, _FILTER_WORDS)
        bit_exprs = (
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
        return F.expr(f"({hash_expr} >>> 18) % {n_words}"), F.expr(
            " | ".join(bit_exprs)
        )


def filter_by_ranges(df: DataFrame, column: str, ranges: list[KeyRange]) -> DataFrame:
    """Return the rows whose ``column`` falls within ``ranges``, a non-empty ascending list.

    If there are too many ranges, the closest are merged, so rows in those gaps are also returned.
    """
    return df.filter(
        _build_range_predicate(
            f"`{column}`", _coalesce_ranges(ranges, MAX_PUSHDOWN_RANGES)
        )
    )


def _coalesce_ranges(ranges: list[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge ranges across the smallest gaps until at most ``max_ranges`` remain."""
    gaps_widest_first = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(gaps_widest_first[: max_ranges - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _build_range_predicate(column: str, ranges: list[KeyRange]) -> str:
    """Build a binary-search SQL predicate that Parquet can check against its min/max statistics."""
    bounds_check = f"{column} >= {ranges[0][0]} AND {column} <= {ranges[-1][1]}"
    mid = len(ranges) // 2
    if not mid:
        return bounds_check
    return f"{bounds_check} AND ({_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])})"
