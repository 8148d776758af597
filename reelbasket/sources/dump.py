"""Readers for a raw dump."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession

from reelbasket.model.dump import DUMP_FILES, DumpFile
from reelbasket.runtime.staging import stage_table
from reelbasket.sources import files
from reelbasket.sources.tables import LazyTables, Tables, read_parquet
from reelbasket.sources.tsv import read_text_tsv


def open_dump(
    spark: SparkSession, dump_dir: str, reread: Container[str] = ()
) -> Tables:
    """Open the five tables of a dump, with all columns as strings.

    Each table may be Parquet (``title_basics.parquet``) or TSV (``title.basics.tsv`` or
    ``title.basics.tsv.gz``), stored as a file or a directory of files. Each TSV file is parsed
    using its own header. TSV tables listed in ``reread`` are parsed once and staged, for jobs that
    scan them multiple times.
    """
    return LazyTables(
        DUMP_FILES,
        lambda name: _open_file(spark, dump_dir, DUMP_FILES[name], name in reread),
    )


def fingerprint_dump(spark: SparkSession, dump_dir: str) -> str:
    """Hash the dump's file names, sizes and modification times for change detection."""
    return files.version(
        spark, [_find_dump_file(spark, dump_dir, file) for file in DUMP_FILES.values()]
    )


def _open_file(
    spark: SparkSession, dump_dir: str, file: DumpFile, stage_tsv: bool
) -> DataFrame:
    path = _find_dump_file(spark, dump_dir, file)
    if path.endswith(".parquet"):
        return read_parquet(spark, path, file.schema)
    df = read_text_tsv(spark, path, file.columns)
    return stage_table(df).frame if stage_tsv else df


def _find_dump_file(spark: SparkSession, dump_dir: str, file: DumpFile) -> str:
    for name in (f"{file.name}.parquet", file.tsv_name, f"{file.tsv_name}.gz"):
        if files.exists(spark, f"{dump_dir}/{name}"):
            return f"{dump_dir}/{name}"
    raise FileNotFoundError(
        f"{dump_dir} holds neither {file.name}.parquet nor {file.tsv_name}[.gz]."
    )
