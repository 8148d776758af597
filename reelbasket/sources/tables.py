"""Parquet I/O with explicit schemas, and mappings of table names to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads tables on first access, so a job requires only the tables it reads."""

    def __init__(
        self, names: Iterable[str], open_table: Callable[[str], DataFrame]
    ) -> None:
        self._frames: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            self._frames[name] = self._open_table(name)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, which avoids schema inference from file footers."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> int:
    """Write a new table and return its row count, without a second pass."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]
