"""Readers for a stored catalog.

A catalog maps the nine table names to DataFrames, and ``credit`` to the union of the credit tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.model.catalog import BRIDGE_TABLES, CREDIT, GENRES, TABLES
from reelbasket.operators.frames import label_frame, union_with_label
from reelbasket.sources.releases import PublishedOutput
from reelbasket.sources.tables import LazyTables, Tables, read_parquet


def build_genre_dimension(spark: SparkSession) -> DataFrame:
    """Build the static genre dimension table."""
    return label_frame(spark, "genre_name", GENRES)


def build_catalog(read_table: Callable[[str], DataFrame]) -> Tables:
    """Build a catalog that lazily loads the nine tables with ``read_table``."""

    def resolve_table(name: str) -> DataFrame:
        if name != CREDIT.name:
            return read_table(name)
        credits_df = union_with_label(
            {bridge: read_table(bridge) for bridge in BRIDGE_TABLES}, "bridge"
        )
        return credits_df.select(*CREDIT.columns)

    return LazyTables([*TABLES, CREDIT.name], resolve_table)


def open_catalog(spark: SparkSession, data_dir: str) -> Tables:
    """Open the latest published tables in ``data_dir``, falling back to the flat tables."""
    published = PublishedOutput(spark, data_dir)
    flat_catalog = _open_flat_catalog(spark, data_dir)

    def read_table(name: str) -> DataFrame:
        path = published.find(name)
        return (
            read_parquet(spark, path, TABLES[name].schema)
            if path
            else flat_catalog[name]
        )

    return build_catalog(read_table) if published.current() else flat_catalog


def _open_flat_catalog(spark: SparkSession, data_dir: str) -> Tables:
    """Open a catalog stored as ``cat_<table>.parquet``, with credits in ``cat_credit.parquet``."""

    def read_table(name: str) -> DataFrame:
        if name == "genre":
            return build_genre_dimension(spark)
        if name in BRIDGE_TABLES:
            return (
                read_table(CREDIT.name).filter(F.col("bridge") == name).drop("bridge")
            )
        table_spec = CREDIT if name == CREDIT.name else TABLES[name]
        return read_parquet(spark, f"{data_dir}/cat_{name}.parquet", table_spec.schema)

    return LazyTables([*TABLES, CREDIT.name], read_table)
