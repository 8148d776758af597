"""Materialize intermediate DataFrames and measure their size.

A staged DataFrame is computed once, measured in the same pass, and survives executor loss. All
broadcast decisions in the library are based on these measurements.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from reelbasket.runtime.session import get_size_setting_bytes
from reelbasket.runtime.workspace import new_scratch_dir, ensure_checkpoint_dir
from reelbasket.sources import files

COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_WORD_BYTES = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_paths: ContextVar[list[str] | None] = ContextVar("staged_tables", default=None)


@dataclass(frozen=True)
class StagedFrame:
    """A materialized DataFrame, its row count, and whether it is within the broadcast threshold."""

    frame: DataFrame
    rows: int
    is_small: bool
    metrics: Mapping[str, Any]

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a hint for use as the right side of a potentially skewed join.

        A small DataFrame is broadcast. A large one is sort-merge joined directly after a shuffle,
        the only plan shape in which adaptive query execution splits skewed partitions. It does not
        split them when one side is an aggregate on the join key.
        """
        return F.broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def derived_lookup(self, derived_df: DataFrame) -> DataFrame:
        """Like :attr:`lookup`, for a filter or aggregate that is never larger than this frame."""
        return F.broadcast(derived_df) if self.is_small else stage(derived_df).lookup


def stage(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Checkpoint ``frame`` to the shared directory and compute the aggregates in ``metrics``."""
    ensure_checkpoint_dir(frame.sparkSession)
    return _stage(frame, lambda observed_df: observed_df.checkpoint(), metrics)


def stage_table(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Like :func:`stage`, but materialize ``frame`` as a Parquet table.

    Parquet has slightly more setup overhead but is cheaper to read per row, so it suits large
    DataFrames. Spark also knows a table's actual size, whereas a checkpoint inherits an estimate.
    In iterative joins, those estimates multiply until query planning stalls.
    """
    spark = frame.sparkSession
    return _stage(
        frame, partial(_write_and_read, new_staging_path(spark), spark), metrics
    )


def stage_packed(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Like :func:`stage_table`, with encodings that compress IDs well, especially when sorted."""
    spark = frame.sparkSession
    materialize = partial(
        _write_and_read, new_staging_path(spark), spark, **COMPRESSED_PARQUET_OPTIONS
    )
    return _stage(frame, materialize, metrics)


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path, cleaned up by an enclosing :func:`reclaiming_staged_tables`."""
    path = new_scratch_dir(spark, "staged")
    if (tracked_paths := _staged_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def reclaiming_staged_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within the block on exit, even if it raises."""
    token = _staged_paths.set(tracked_paths := [])
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in tracked_paths:
            files.delete_scratch_dir(spark, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to delete shuffle files as soon as each query finishes.

    Otherwise, shuffle files from chained staging steps remain until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def staged_briefly(frame: DataFrame, reader: SparkSession) -> Iterator[StagedFrame]:
    """Stage ``frame`` as a table for the ``reader`` session and delete it on exit."""
    path = new_scratch_dir(frame.sparkSession, "staged")
    try:
        yield _stage(frame, partial(_write_and_read, path, reader), {})
    finally:
        files.delete_scratch_dir(reader, path)


def _write_and_read(
    path: str, reader: SparkSession, rows: DataFrame, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def _stage(
    frame: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> StagedFrame:
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(f"`{f.name}`", f.dataType) for f in frame.schema
    )
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation,
            F.expr("count(*) AS _rows"),
            F.expr(f"sum({_WORD_BYTES}L + {row_bytes_sql}) AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed_metrics = observation.get
    threshold = get_size_setting_bytes(
        frame.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return StagedFrame(
        frame=materialized_df,
        rows=observed_metrics["_rows"],
        is_small=(observed_metrics["_bytes"] or 0) <= threshold,
        metrics={name: observed_metrics[name] for name in metrics},
    )


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size, including nested values."""
    match data_type:
        case StringType() | BinaryType():
            terms = [f"coalesce(octet_length({expr}), 0)"]
        case StructType():
            terms = [
                _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in data_type
            ]
        case MapType(keyType=key_type, valueType=value_type):
            accessors = {"map_keys": key_type, "map_values": value_type}
            terms = [
                _estimate_bytes_sql(f"{func}({expr})", ArrayType(dtype))
                for func, dtype in accessors.items()
            ]
        case ArrayType(elementType=NumericType() | StringType() as element_type):
            terms = [f"{_WORD_BYTES}L * coalesce(array_size({expr}), 0)"]
            if isinstance(element_type, StringType):
                terms.append(f"octet_length(concat_ws('', {expr}))")
        case ArrayType(elementType=element_type):
            merge_sql = f"(total, element) -> total + {_estimate_bytes_sql('element', element_type)}"
            terms = [f"coalesce(aggregate({expr}, 0L, {merge_sql}), 0)"]
        case _:
            terms = []
    return " + ".join([f"{_WORD_BYTES}L", *terms])
