"""Helpers for building small input tables without using Spark's Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbasket.model.catalog import CREDIT, HAS_GENRE, PERSON, RATING, TITLE
from reelbasket.model.documents import FEED, TITLES
from reelbasket.model.dump import DUMP_FILES

Rows = Iterable[Sequence]

SCHEMAS = {
    **{name: file.schema for name, file in DUMP_FILES.items()},
    **{
        f"cat_{table.name}": table.schema
        for table in (TITLE, PERSON, RATING, HAS_GENRE, CREDIT)
    },
    "title_docs": TITLES.schema,
    "migrated_titles": TITLES.schema,
    "doc_feed": FEED.schema,
}


def frame(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def title_row(tconst: int, **changes: object) -> tuple:
    """Return a valid title row, with ``changes`` overriding the default column values."""
    defaults = (tconst, "movie", f"Title {tconst}", None, False, 2000, None, 90)
    return tuple({**dict(zip(TITLE.columns, defaults)), **changes}.values())


def get_file_row_counts(directory: str) -> list[int]:
    """Return the row count of each Parquet file under ``directory``."""
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the mtime of each file under ``directory``, for checking that none was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
