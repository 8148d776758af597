"""Parquet logs of numbered batches with exactly-once appends.

Each write attempt uses a unique ID and commits a journal entry after all its rows are written.
Readers only see committed attempts, so partial writes are never visible and retries are
idempotent. Batches must be appended in ascending ID order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelbasket.operators.frames import empty_frame
from reelbasket.sources.journal import Journal
from reelbasket.sources.tables import write_parquet

_ATTEMPT_COLUMN = "batch"
# A lookup groups its keys into 2 ** _KEY_BITS buckets and scans at most _MAX_RANGES key ranges.
_KEY_BITS = 12
_MAX_RANGES = 64


@dataclass(frozen=True)
class _BaseLog:
    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        entry = self._commits.latest()
        return -1 if entry is None else entry["id"]

    @property
    def _commits(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_commits")


@dataclass(frozen=True)
class BatchLog(_BaseLog):
    """An append-only log stored under ``folder/[<partition>=<value>/]batch=<attempt>``."""

    partition_by: tuple[str, ...] = ()
    max_rows_per_file: int = 0

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as a batch, unless that batch is already committed."""
        if batch_id <= self.last_batch:
            return
        attempt_id = _new_attempt_id(batch_id)
        (
            df.select(*self.schema.names, F.lit(attempt_id).alias(_ATTEMPT_COLUMN))
            .write.mode("append")
            .option("maxRecordsPerFile", self.max_rows_per_file)
            .partitionBy(*self.partition_by, _ATTEMPT_COLUMN)
            .parquet(self.folder)
        )
        self._commits.append({"id": batch_id, _ATTEMPT_COLUMN: attempt_id})

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if self.last_batch < 0:
            return empty_frame(self.spark, self.schema)
        stored_schema = StructType(
            [*self.schema, StructField(_ATTEMPT_COLUMN, StringType())]
        )
        df = self.spark.read.schema(stored_schema).parquet(self.folder)
        commits_df = self._commits.as_table(f"{_ATTEMPT_COLUMN} string")
        return df.join(commits_df, _ATTEMPT_COLUMN, "left_semi").select(
            *self.schema.names
        )


@dataclass(frozen=True)
class SortedLog(_BaseLog):
    """A log of sorted segments that supports lookups on its first column, an integer key.

    Each new segment is compacted with preceding segments that are at most twice its size. This
    keeps both the segment count and the number of rewrites per row logarithmic.
    """

    @property
    def key(self) -> str:
        return self.schema.names[0]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` unless the batch is already committed. Evaluates ``df`` more than once."""
        if batch_id <= self.last_batch:
            return
        segments = self._segments()
        segments_to_merge = []
        n_rows = df.count()
        while segments and next(reversed(segments.values())) <= 2 * n_rows:
            name, n_segment_rows = segments.popitem()
            segments_to_merge.append(name)
            n_rows += n_segment_rows
        if n_rows:
            merged_df = df.select(*self.schema.names).unionByName(
                self._scan(segments_to_merge)
            )
            name = _new_attempt_id(batch_id)
            segments[name] = write_parquet(
                merged_df.sort(merged_df.columns), f"{self.folder}/{name}"
            )
        self._commits.append({"id": batch_id, "segments": segments})

    def read(self, through: int | None = None) -> DataFrame:
        """Read all committed batches, or only those up to and including batch ``through``."""
        return self._scan(list(self._segments(through)))

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return all stored rows whose key is in ``batch_df``, plus some rows with nearby keys.

        Filtering on a few narrow key ranges lets Parquet skip all other pages. A single old key
        among recent ones therefore reads one extra page instead of everything in between.
        """
        predicates = (
            f"`{self.key}` BETWEEN {low}L AND {high}L"
            for low, high in self._cover(batch_df)
        )
        return self.read().filter(" OR ".join(predicates) or "false")

    def _cover(self, batch_df: DataFrame) -> list[tuple[int, int]]:
        bounds = F.min(self.key), F.max(self.key)
        min_key, max_key = batch_df.agg(*bounds).first()
        if min_key is None:
            return []
        bucket = F.shiftright(
            self.key, max(0, (max_key - min_key).bit_length() - _KEY_BITS)
        )
        _, lows, highs = zip(
            *sorted(batch_df.groupBy(bucket).agg(*bounds).dropna().collect())
        )
        widest_gaps = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
        splits = sorted(widest_gaps[: _MAX_RANGES - 1])
        return [
            (lows[start], highs[end - 1])
            for start, end in zip([0, *splits], [*splits, len(lows)])
        ]

    def _segments(self, through: int | None = None) -> dict[str, int]:
        """Return a mapping of segment name to row count, oldest first."""
        for entry in self._commits.newest_first():
            if through is None or entry["id"] <= through:
                return entry["segments"]
        return {}

    def _scan(self, names: list[str]) -> DataFrame:
        if not names:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{n}" for n in names)
        )


def _new_attempt_id(batch_id: int) -> str:
    return f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"
