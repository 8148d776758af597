"""Parquet tables sorted by id for efficient point and range lookups.

Each file holds one id range in small pages. A sidecar index of these ranges lets readers prune
files without listing or opening them. Within a file, Parquet statistics enable page skipping.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbasket.operators.frames import empty_frame, union_all
from reelbasket.operators.key_filters import (
    MAX_PUSHDOWN_RANGES,
    KeyRange,
    filter_by_ranges,
)
from reelbasket.sources import files
from reelbasket.sources.tables import read_parquet

ROWS_PER_FILE = 1_000_000

# Cap the file count to bound the index that readers collect. Larger tables get larger files.
_MAX_FILES = 50_000
# Requested ranges fill at most this many scans. A plan has at most about twice as many in total.
_FULL_SCANS = 16
_POINT_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 1_000,
    "parquet.block.size": 32 << 20,
}
_RANGE_SCHEMA = "file_name string, first_id long, last_id long"


def write_sorted_by_id(
    df: DataFrame, id_column: str, path: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Write a standard Parquet table sorted by id, plus its range index. Return the row count."""
    n_rows = df.count()
    n_files = min(math.ceil(n_rows / rows_per_file), _MAX_FILES) or 1
    sorted_df = df.repartitionByRange(n_files, id_column).sortWithinPartitions(
        id_column
    )
    sorted_df.write.options(**_POINT_LOOKUP_OPTIONS).parquet(path)
    written_df = read_parquet(df.sparkSession, path, df.schema)
    written_df.groupBy(F.col("_metadata.file_name")).agg(
        F.min(id_column).alias("first_id"), F.max(id_column).alias("last_id")
    ).write.parquet(_ranges_path(path))
    return n_rows


def read_id_ranges(
    spark: SparkSession,
    path: str,
    schema: StructType,
    id_column: str,
    id_ranges: list[KeyRange],
) -> DataFrame:
    """Read a superset of the rows in ``id_ranges``, which must be in ascending order.

    Only a few ranges can be pushed down to one scan. Beyond that, files are split across several
    scans, each filtered by the ranges that overlap its files. Without an index, all rows are read.
    """
    if not files.exists(spark, _ranges_path(path)):
        return read_parquet(spark, path, schema)
    file_ranges = (
        read_parquet(spark, _ranges_path(path), _RANGE_SCHEMA).dropna().collect()
    )
    scans = _plan_scans(file_ranges, id_ranges)

    def read_scan(scan: _Scan) -> DataFrame:
        df = spark.read.schema(schema).parquet(
            *(f"{path}/{name}" for name in scan.file_names)
        )
        scan_ranges = id_ranges[scan.first_span : scan.end_span]
        return filter_by_ranges(df, id_column, scan_ranges) if len(scans) > 1 else df

    return union_all(map(read_scan, scans)) if scans else empty_frame(spark, schema)


@dataclass
class _Scan:
    file_names: list[str]
    first_span: int
    end_span: int


def _plan_scans(file_ranges: list[Row], id_ranges: list[KeyRange]) -> list[_Scan]:
    """Group files overlapping ``id_ranges`` into scans in id order, limiting ranges per scan."""
    ranges_per_scan = max(MAX_PUSHDOWN_RANGES, math.ceil(len(id_ranges) / _FULL_SCANS))
    scans = []
    for name, first_id, last_id in sorted(
        file_ranges, key=itemgetter("first_id", "last_id")
    ):
        start = bisect_left(id_ranges, first_id, key=itemgetter(1))
        end = bisect_right(id_ranges, last_id, key=itemgetter(0))
        if start == end:
            continue
        if not scans or end > max(
            scans[-1].first_span + ranges_per_scan, scans[-1].end_span
        ):
            scans.append(_Scan([], start, end))
        scans[-1].file_names.append(name)
        scans[-1].end_span = end
    return scans


def _ranges_path(path: str) -> str:
    return f"{path}_ranges"
