"""A title migration that can be interrupted at any point and resumed.

Pending titles are split into a few *waves*, each a contiguous id range. A wave is one Spark job
that writes many batch files and commits them together. The committed documents act as the
checkpoint, so a restart never drops or duplicates a document, even if the catalogue has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from reelbasket.model.documents import BATCH_SIZE, TITLES
from reelbasket.plans.migration import embed_title_lists, validate_source_rows
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import stage
from reelbasket.sources.batch_log import BatchLog
from reelbasket.sources.collections import from_documents, to_documents
from reelbasket.sources.tables import Tables

RUN_COLUMN = "stored_in_run"


def migrate_pending_titles(
    spark: SparkSession,
    catalog: Tables,
    output_dir: str,
    n_waves: int = 8,
    stop_after: int | None = None,
) -> int:
    """Migrate the valid titles not yet written, and return the number of waves committed.

    More waves mean less work lost on failure but more catalogue scans. ``stop_after`` ends the
    run after that many waves, for instance to fit a maintenance window.
    """
    batch_log = _title_log(spark, output_dir)
    migrated = from_documents(batch_log.read(), TITLES)
    validated = validate_source_rows(catalog, TITLES)
    percentiles = [wave / n_waves for wave in range(1, n_waves + 1)]
    pending = stage(
        validated.accepted.join(migrated.select("tconst"), "tconst", "left_anti"),
        quantiles=F.percentile_approx("tconst", percentiles),
        first=F.min("tconst"),
        last=F.max("tconst"),
    )
    waves = _id_ranges(**pending.metrics)[:stop_after] if pending.rows else []
    if waves:
        run_id = (migrated.agg(F.max(RUN_COLUMN)).first()[0] or 0) + 1
        rejected = validated.rejected.withColumn("rejected_in_run", F.lit(run_id))
        BatchLog(spark, f"{output_dir}/quarantine", rejected.schema).append(
            run_id, rejected
        )
        for batch_id, (min_id, max_id) in enumerate(waves, batch_log.last_batch + 1):
            titles = pending.frame.filter(F.col("tconst").between(min_id, max_id))
            documents = embed_title_lists(titles, catalog).withColumn(
                RUN_COLUMN, F.lit(run_id)
            )
            batch_log.append(batch_id, to_documents(documents, TITLES))
    report(
        "migrate_pending_titles",
        {"n_pending": pending.rows, "n_waves_stored": len(waves)},
    )
    return len(waves)


def migrated_titles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the documents of all committed waves, each with the id of the run that wrote it."""
    return from_documents(_title_log(spark, output_dir).read(), TITLES)


def _title_log(spark: SparkSession, output_dir: str) -> BatchLog:
    schema = TITLES.stored_schema.add(RUN_COLUMN, IntegerType())
    return BatchLog(
        spark, f"{output_dir}/{TITLES.name}", schema, max_rows_per_file=BATCH_SIZE
    )


def _id_ranges(quantiles: list[int], first: int, last: int) -> list[tuple[int, int]]:
    """Split the ids from ``first`` to ``last`` into inclusive ranges ending at the quantiles."""
    if first == last:
        return [(first, last)]
    # Clamp the bounds: Spark computes quantiles as doubles, which can round large ids out of range.
    split_points = {min(max(bound, first), last - 1) for bound in quantiles[:-1]}
    ends = [*sorted(split_points), last]
    return list(zip([first, *(end + 1 for end in ends)], ends))
