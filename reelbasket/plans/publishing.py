"""Publish the catalogue as nine metastore tables with declared types, defaults and statistics."""

from __future__ import annotations

from reelbasket.model.catalog import TABLES
from reelbasket.operators.constraints import column_violations
from reelbasket.operators.screening import ValidationResult
from reelbasket.runtime.parallel import run_for_each_key, run_in_parallel
from reelbasket.sources.catalog import build_catalog
from reelbasket.sources.named_tables import NamedTables
from reelbasket.sources.releases import PublishedOutput, Release, new_release
from reelbasket.sources.tables import Tables, write_parquet

DEFAULT_DATABASE = "films"


def publish_tables(catalog: Tables, target: NamedTables, output_dir: str) -> Release:
    """Deduplicate and write each table, then register it in the metastore.

    Rows that exceed a maximum length are quarantined; no other constraints are checked. The
    metastore is updated only after all nine tables are written, so a failed write leaves the
    previously published tables in place.
    """
    spark = target.spark
    target.refuse_foreign(TABLES)
    with new_release(spark, output_dir, "publish_tables") as release:

        def write_table(name: str) -> dict[str, int]:
            checks = column_violations(TABLES[name].fields).items()
            length_checks = {
                rule: expr for rule, expr in checks if rule.startswith("max_length")
            }
            validated = ValidationResult(
                catalog[name].select(*TABLES[name].columns), length_checks
            )
            n_stored, n_rejected = run_in_parallel(
                spark,
                lambda: write_parquet(
                    validated.accepted.distinct(), release.path(name)
                ),
                lambda: write_parquet(
                    validated.rejected.distinct(), release.quarantine_path(name)
                ),
            )
            return {"n_stored": n_stored, "n_rejected": n_rejected}

        release.report.update(
            database=target.database,
            tables=run_for_each_key(spark, write_table, TABLES),
        )
    attach_tables(target, release.folder)
    return release


def attach_tables(target: NamedTables, folder: str) -> None:
    """Register and analyse the tables last published in ``folder``, without copying them.

    Registrations last as long as the session's metastore. With Spark's in-memory metastore, each
    new application must attach the folder again, which also picks up rows since appended via SQL.
    """
    published = PublishedOutput(target.spark, folder)
    paths = {name: published.find(name) for name in TABLES}
    if missing := [name for name, path in paths.items() if path is None]:
        raise FileNotFoundError(
            f"{folder} lacks the published tables {', '.join(missing)}."
        )
    target.refuse_foreign(TABLES)
    for name, path in paths.items():
        target.declare(TABLES[name], path)
    run_for_each_key(target.spark, target.analyze, TABLES)


def named_catalog(source: NamedTables) -> Tables:
    """Expose the metastore tables as a catalogue that any job can read."""
    return build_catalog(lambda name: source.spark.table(source.name(name)))
