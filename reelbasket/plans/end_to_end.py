"""End-to-end pipeline from a raw dump to association rules, in four restartable phases."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelbasket.plans.cleaning import clean_dump, open_cleaned
from reelbasket.plans.loading import load_catalog
from reelbasket.plans.migration import migrate_collections
from reelbasket.plans.mining import publish_rules
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import reclaiming_staged_tables
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.collections import open_collections
from reelbasket.sources.dump import fingerprint_dump
from reelbasket.sources.releases import PublishedOutput, Release

PHASES = ("cleaned", "catalog", "collections", "rules")


def run_phases(
    spark: SparkSession, dump_dir: str, output_dir: str, through: str = PHASES[-1]
) -> dict[str, Release]:
    """Run the pipeline up to and including phase ``through``, and return each phase's release.

    Each phase publishes to its own folder under ``output_dir`` and records its input. A restart
    skips phases whose release was built from their current input. A dump is identified by its
    folder and its file names, sizes and timestamps. Each phase's staged tables are removed before
    the next phase starts.
    """
    releases: dict[str, Release] = {}
    source = dump_dir
    for phase in PHASES[: PHASES.index(through) + 1]:
        folder = f"{output_dir}/{phase}"
        release = PublishedOutput(spark, folder).current()
        if release is not None and _is_built_from(spark, release, phase, source):
            report("run_phases", {"skipped": phase, "release": release.folder})
        else:
            with reclaiming_staged_tables(spark):
                release = _run_phase(spark, phase, source, folder, releases)
        releases[phase] = release
        source = release.folder
    return releases


def _is_built_from(
    spark: SparkSession, release: Release, phase: str, source: str
) -> bool:
    """Return whether ``release`` was built from the current contents of ``source``.

    Releases are immutable, but a dump can be overwritten, so its fingerprint is also checked.
    """
    if release.report.get("source") != source:
        return False
    return phase != "cleaned" or release.report.get("version") == fingerprint_dump(
        spark, source
    )


def _run_phase(
    spark: SparkSession,
    phase: str,
    source: str,
    folder: str,
    earlier: Mapping[str, Release],
) -> Release:
    if phase == "cleaned":
        return clean_dump(spark, source, folder)
    if phase == "catalog":
        return load_catalog(spark, open_cleaned(spark, source), folder, source=source)
    catalog = open_catalog(spark, earlier["catalog"].folder)
    if phase == "collections":
        return migrate_collections(spark, catalog, folder, source=source)
    catalog_and_collections = ChainMap(catalog, open_collections(spark, source))
    return publish_rules(spark, catalog_and_collections, folder, source=source)
