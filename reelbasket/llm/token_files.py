"""Read and write a corpus as files of bit-packed token ids.

A corpus folder holds ``files/``, in the format of :mod:`reelbasket.llm.token_format`, and a Parquet
``manifest/`` that lists them in order. The manifest is written last and marks the corpus complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.llm import token_format
from reelbasket.llm.encoders import TokenizerFile
from reelbasket.llm.expressions import id_and_text
from reelbasket.llm.prefix_sums import with_exclusive_prefix_sum
from reelbasket.llm.workers import Batches, map_batches, split_text_batches
from reelbasket.runtime.staging import stage_table

_MANIFEST_SCHEMA = "file string, sequence long, n_docs long, n_tokens long"
# Broadcast limit for file offsets (two numbers per file); about 250 TB at the default file size.
_MAX_BROADCAST_FILES = 4_000_000
_TOKENS_PER_BATCH = 1 << 21
# Length of the text prefix in the range key, which spreads duplicate and null ids across tasks.
_RANGE_KEY_CHARS = 32
# A file's sequence number packs its epoch, partition id, and index within that epoch and partition.
_EPOCH_SHIFT, _TASK_SHIFT = 48, 24
_MAX_EPOCHS = 1 << (63 - _EPOCH_SHIFT)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 25,
    block_tokens: int = 1 << 14,
    n_epochs: int = 1,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Files roll over after the document that reaches ``file_tokens``, so documents are never split.
    Null and empty texts encode to just ``end_id``. Null ids sort first, duplicate rows are kept,
    and rows with the same id are ordered by text. Empty input gives an empty manifest.

    Copies of a duplicate row are distributed round-robin across ``n_epochs`` consecutive epochs,
    each in ``doc_id`` order, so that a copy does not immediately follow its original.
    """
    if not 1 <= n_epochs <= _MAX_EPOCHS:
        raise ValueError(f"There must be 1 to {_MAX_EPOCHS} epochs, got {n_epochs}.")
    tokenizer = TokenizerFile.read(tokenizer_path)
    bits = token_format.bits_needed(max(tokenizer.encoder().n_ids, end_id + 1))
    packer = _TokenPacker(tokenizer, end_id, bits, file_tokens, block_tokens, n_epochs)
    sorted_docs = (
        docs.select(id_and_text())
        .repartitionByRange("doc_id", F.substring("text", 1, _RANGE_KEY_CHARS))
        .sortWithinPartitions("doc_id", "text")
    )
    # The text sink writes a row's bytes unchanged. With one row per file, this produces plain
    # binary files on any file system, committed exactly once even if tasks are retried.
    contents = map_batches(sorted_docs, packer.files, "contents binary")
    writer = contents.select(F.col("contents").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(f"{folder}/files", compression="none")

    headers = _read_binary_files(docs.sparkSession, folder).select(
        F.substring_index("path", "/", -1).alias("file"),
        F.substring("content", 1, token_format.HEADER.itemsize).alias("header"),
    )
    manifest = stage_table(map_batches(headers, _parse_headers, _MANIFEST_SCHEMA)).frame
    with_exclusive_prefix_sum(
        manifest, "n_tokens", ["sequence"], "start"
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: ``file``, ``sequence``, ``n_docs``, ``n_tokens`` and ``start`` offset."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids, including the end token.
    """
    file_offsets = read_manifest(spark, folder).select(
        "sequence", F.col("start").alias("file_start")
    )
    if file_offsets.count() <= _MAX_BROADCAST_FILES:
        file_offsets = F.broadcast(file_offsets)
    schema = "sequence long, doc_id long, start long, n_tokens long, ids binary"
    documents = map_batches(
        _read_binary_files(spark, folder).select("content"), _unpack_files, schema
    )
    return documents.join(file_offsets, "sequence").select(
        "doc_id",
        (F.col("file_start") + F.col("start")).alias("start"),
        "n_tokens",
        "ids",
    )


@dataclass(frozen=True)
class _TokenPacker:
    tokenizer: TokenizerFile
    end_id: int
    bits: int
    file_tokens: int
    block_tokens: int
    n_epochs: int

    def files(self, batches: Batches) -> Batches:
        """Keep one file open per epoch and flush all when their total reaches ``file_tokens``."""
        new_file = partial(token_format.TokenFileBuilder, self.bits, self.block_tokens)
        sequence = TaskContext.get().partitionId() << _TASK_SHIFT
        open_files, n_tokens, epoch, prev_doc_id, prev_token_ids = {}, 0, 0, None, ()
        for doc_id, token_ids in self._encoded(batches):
            if n_tokens >= self.file_tokens:
                yield from (
                    _to_single_row_batch(file.finish()) for file in open_files.values()
                )
                open_files, n_tokens, sequence = {}, 0, sequence + 1
            is_duplicate = doc_id == prev_doc_id and np.array_equal(
                token_ids, prev_token_ids
            )
            epoch = (epoch + 1) % self.n_epochs if is_duplicate else 0
            if epoch not in open_files:
                open_files[epoch] = new_file(epoch << _EPOCH_SHIFT | sequence)
            open_files[epoch].add(doc_id, token_ids)
            n_tokens = n_tokens + len(token_ids)
            prev_doc_id = doc_id
            prev_token_ids = token_ids
        yield from (_to_single_row_batch(file.finish()) for file in open_files.values())

    def _encoded(self, batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = self.tokenizer.encoder()
        end_token = np.array([self.end_id], np.uint32)
        for batch in split_text_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                yield doc_id, np.concatenate((token_ids[start:end], end_token))


def _to_single_row_batch(contents: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"contents": _to_binary_array(contents, np.array([0, len(contents)]))}
    )


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{folder}/files")
        .filter(F.col("length") > 0)
    )


def _parse_headers(batches: Batches) -> Batches:
    for batch in batches:
        headers = [
            token_format.read_header(header.as_py()) for header in batch["header"]
        ]
        columns = {
            name: [h[name] for h in headers]
            for name in ("sequence", "n_docs", "n_tokens")
        }
        yield pa.record_batch({"file": batch["file"], **columns})


def _unpack_files(batches: Batches) -> Batches:
    for batch in batches:
        for contents in batch["content"]:
            yield from _iter_document_batches(
                token_format.TokenFile(contents.as_buffer())
            )


def _iter_document_batches(file: token_format.TokenFile) -> Batches:
    split_points = np.flatnonzero(np.diff(file.doc_bounds[1:] // _TOKENS_PER_BATCH)) + 1
    for start_doc, end_doc in pairwise([0, *split_points, len(file.doc_ids)]):
        offsets = file.doc_bounds[start_doc : end_doc + 1]
        token_ids = file.tokens(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "sequence": np.full(end_doc - start_doc, file.sequence),
                "doc_id": pa.array(file.doc_ids[start_doc:end_doc]),
                "start": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": _to_binary_array(
                    token_ids, token_ids.itemsize * (offsets - offsets[0])
                ),
            }
        )
