"""Exact token counts for texts of any length.

A tokenizer needs over a hundred bytes of memory per character, so long texts are encoded in
overlapping chunks. Tokens near a chunk boundary may be wrong, so two chunks are spliced only at a
piece that has the same offsets and token ids in both and is far enough from both boundaries.

The splice is exact. A pre-tokenizer scans left to right without lookbehind, so the left chunk is
correct until the lookahead reaches its end, and the right chunk is correct from any true piece
boundary onwards. Without a pre-tokenizer, a BPE encoding is correct if every pair of adjacent
tokens is (Berglund and van der Merwe, 2023), and around a shared token each such pair comes from
one of the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelbasket.llm.encoders import Encoder, TokenizerFile
from reelbasket.llm.expressions import id_and_text
from reelbasket.llm.workers import Batches, map_batches, split_text_batches


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for each row.

    Token counts match encoding each text in one pass, regardless of chunk and overlap size. Null
    and empty texts have zero bytes and tokens. Null ids and duplicate rows are counted like any
    other row, and empty input gives empty output.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk.")
    count_fn = partial(
        _count_tokens_in_batches,
        TokenizerFile.read(tokenizer_path),
        chunk_chars,
        overlap_chars,
    )
    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks long"
    return map_batches(docs.select(id_and_text()), count_fn, schema)


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of ``text``, one list per chunk.

    If adjacent chunks share no piece, for example inside a very long word, the overlap is doubled
    until they do.
    """
    left = _Chunk(encoder, text, 0, chunk_chars)
    n_emitted = 0
    overlap = overlap_chars
    while left.end < len(text):
        start = left.end - overlap
        right = _Chunk(encoder, text, start, start + max(chunk_chars, 2 * overlap))
        splice_point = _find_splice_point(left, n_emitted, right, encoder.lookahead)
        if splice_point is None:
            overlap *= 2
            left = _Chunk(encoder, text, left.start, start + overlap)
        else:
            yield left.ids[n_emitted : left.ids_before[splice_point]]
            left = right
            n_emitted = right.ids_before[splice_point]
            overlap = overlap_chars
    yield left.ids[n_emitted:]


class _Chunk:
    """An encoded slice of a text, with offsets relative to the start of the full text."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int) -> None:
        self.start, self.end = start, end
        self.ids, pieces = encoder.encode_with_offsets(text[start:end])
        self.ids_before = {start + offset: n_ids for offset, n_ids in pieces.items()}

    def ids_between(self, start: int, end: int) -> list[int] | None:
        if start in self.ids_before and end in self.ids_before:
            return self.ids[self.ids_before[start] : self.ids_before[end]]
        return None


def _find_splice_point(
    left: _Chunk, n_emitted: int, right: _Chunk, margin: int
) -> int | None:
    """Return the start of the first shared piece at least ``margin`` from both chunk boundaries."""
    for start, end in pairwise(right.ids_before):
        if end > left.end - margin:
            break
        ids_match = left.ids_between(start, end) == right.ids_between(start, end)
        if (
            ids_match
            and start >= right.start + margin
            and left.ids_before[start] >= n_emitted
        ):
            return start
    return None


def _count_tokens_in_batches(
    tokenizer: TokenizerFile, chunk_chars: int, overlap_chars: int, batches: Batches
) -> Batches:
    encoder = tokenizer.encoder()
    for batch in split_text_batches(batches):
        texts = batch["text"]
        is_long = pc.utf8_length(texts).to_numpy() > chunk_chars
        n_tokens = np.zeros(len(texts), np.int64)
        n_chunks = np.ones(len(texts), np.int64)
        n_tokens[~is_long] = np.diff(encoder.encode(texts.filter(~is_long))[1])
        for row in np.flatnonzero(is_long):
            chunks = encode_in_chunks(
                encoder, texts[row].as_py(), chunk_chars, overlap_chars
            )
            lengths = [len(chunk) for chunk in chunks]
            n_tokens[row], n_chunks[row] = sum(lengths), len(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": n_tokens,
                "n_chunks": n_chunks,
            }
        )
