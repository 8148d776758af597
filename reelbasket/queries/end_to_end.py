"""End-to-end pipelines from the raw dump to documents or association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbasket.plans.end_to_end import run_phases
from reelbasket.plans.mining import read_rules
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.collections import open_collections


def dump_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load, purge and migrate the dump; return the stored titles collection."""
    releases = run_phases(
        spark, data_dir, new_scratch_dir(spark, "phases"), through="collections"
    )
    return open_collections(spark, releases["collections"].folder)["titles"]


def dump_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the association rules from all six mining jobs."""
    releases = run_phases(spark, data_dir, new_scratch_dir(spark, "phases"))
    return read_rules(spark, releases["rules"])
