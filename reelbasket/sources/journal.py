"""An append-only commit log whose lookups stay cheap as it grows."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelbasket.sources import files


@dataclass(frozen=True)
class Journal:
    """A log of small, immutable JSON entries, written atomically to files numbered from 0.

    Sequence numbers have no gaps, so binary search finds the latest without a directory listing.
    """

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, self._path(index))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_missing
        )

    def append(self, entry: Mapping[str, Any]) -> None:
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        files.create_file(self.spark, temp_path, json.dumps(entry))
        files.rename(self.spark, temp_path, self._path(len(self)))

    def latest(self) -> dict[str, Any] | None:
        return next(self.newest_first(), None)

    def newest_first(self, n_entries: int | None = None) -> Iterator[dict[str, Any]]:
        """Lazily yield entries, newest first, optionally as of when the log had ``n_entries``."""
        for index in reversed(range(len(self) if n_entries is None else n_entries)):
            yield json.loads(files.read_file(self.spark, self._path(index)))

    def as_table(self, schema: str) -> DataFrame:
        """Return all entries as a DataFrame read by the executors. The log must not be empty."""
        return self.spark.read.schema(schema).json(f"{self.folder}/*.json")

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:08d}.json"
