"""Helpers for running NumPy and Arrow code over DataFrame partitions in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import reelbasket
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.files import create_file

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package in case executors lack it."""
    _distribute_package(df.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    return df.mapInArrow(func, spark_schema)


def split_text_batches(
    batches: Batches, max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, plus one row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
            for start, end in pairwise([0, *split_indices, batch.num_rows]):
                yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and the offsets delimiting them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying the bytes. The inverse of :func:`utf8_bytes`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def byte_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def positions_in_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


@cache
def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(reelbasket.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_dir(spark, 'library')}.zip"
    create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
