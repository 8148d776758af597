"""Clean the five raw files of a dump into eight typed, load-ready tables.

Cleaning only checks that a row can be parsed. Catalogue constraints are enforced at load time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbasket.functions.cells import TEXT, is_missing, nullify_missing, split_list
from reelbasket.functions.conditions import first_true_name
from reelbasket.model.catalog import BRIDGE_TABLES, TABLES
from reelbasket.model.dump import (
    CREDIT_CATEGORIES,
    CREW_LISTS,
    ENTITY_FILES,
    PERSON_ID,
    TITLE_BASICS,
    TITLE_ID,
    DumpFile,
)
from reelbasket.operators.foreign_keys import (
    partition_by_parent,
    is_orphan,
    key_set,
    mark_orphans,
    stage_for_lookups,
)
from reelbasket.operators.frames import union_with_label
from reelbasket.operators.screening import (
    ValidationResult,
    MaterializedValidation,
    ValidationCounts,
)
from reelbasket.runtime.parallel import run_for_each_key, run_in_parallel
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.dump import fingerprint_dump, open_dump
from reelbasket.sources.releases import PublishedOutput, Release, new_release
from reelbasket.sources.tables import LazyTables, Tables, read_parquet
from reelbasket.sources.tsv import load_typed_tsv, write_tsv

CLEANED_TABLES = tuple(name for name in TABLES if name != "genre")


def repair_shifted_rows(title_basics: DataFrame) -> DataFrame:
    """Realign rows whose two titles were parsed as one field, and add ``repair_state``.

    A quote-aware reader misses the tab delimiter between two titles that start with a quote. All
    later values then shift one column to the left and ``genres`` is a true null. Such a row is
    ``repaired`` if its title contains exactly one tab and ``unrepairable`` otherwise. All other
    rows are ``intact``.
    """
    titles = F.split("primary_title", "\t")
    is_suspect = F.col("genres").isNull()
    is_repairable = is_suspect & (F.array_size(titles) == 2)
    shifted_cols = TITLE_BASICS.columns[TITLE_BASICS.columns.index("original_title") :]
    realigned = {
        "primary_title": F.get(titles, 0),
        "original_title": F.get(titles, 1),
        **{
            target: F.col(source)
            for source, target in zip(shifted_cols, shifted_cols[1:])
        },
    }
    state = (
        F.when(is_repairable, "repaired")
        .when(is_suspect, "unrepairable")
        .otherwise("intact")
    )
    repairs = {
        name: F.when(is_repairable, value).otherwise(F.col(name))
        for name, value in realigned.items()
    }
    return title_basics.withColumns({**repairs, "repair_state": state})


def aligned_rows(dump: Tables, file: DumpFile) -> DataFrame:
    """Return the rows of a raw file, with shifted columns repaired where possible."""
    df = dump[file.name]
    return repair_shifted_rows(df).drop("repair_state") if file is TITLE_BASICS else df


def clean_entities(dump: Tables, table: str) -> ValidationResult:
    """Validate and cast raw ``person``, ``title`` or ``rating`` rows. Duplicates are kept."""
    file = ENTITY_FILES[table]
    checks, typed_cols = {}, []
    for field in TABLES[table].fields:
        cell = F.col(field.name)
        cell_format = file.formats[field.name]
        value = cell_format.convert(nullify_missing(cell)).try_cast(field.data_type)
        overflows = ~is_missing(cell) & value.isNull()
        checks[f"unreadable:{field.name}"] = cell_format.is_malformed(cell) | overflows
        typed_cols.append(value.alias(field.name))
    return ValidationResult(aligned_rows(dump, file), checks, accepted_as=typed_cols)


def genre_entries(dump: Tables) -> DataFrame:
    """Explode genre lists into distinct (title ID, genre) pairs, dropping unparseable IDs."""
    entries = (
        aligned_rows(dump, TITLE_BASICS)
        .withColumn("tconst", TITLE_ID.parse(F.col("tconst")))
        .select("tconst", F.explode(split_list(F.col("genres"))).alias("genre_name"))
        .filter(~is_missing(F.col("genre_name")))
    )
    return stage(entries.distinct()).frame.dropna()


def clean_genres(dump: Tables) -> ValidationResult:
    """Build the title-to-genre bridge table. Unknown genres are kept, then rejected on load."""
    is_malformed = TEXT.is_malformed(F.col("genre_name"))
    return ValidationResult(
        genre_entries(dump), {"unreadable:genre_name": is_malformed}
    )


def parse_ids(dump: Tables, table: str) -> DataFrame:
    """Parse the ID of every raw row of ``table``, valid or not. Unparseable IDs become null."""
    file = ENTITY_FILES[table]
    column = file.id_column
    return dump[file.name].select(
        file.formats[column].parse(F.col(column)).alias(column)
    )


def credit_parent_keys(dump: Tables) -> dict[str, StagedFrame]:
    """Return the set of parent keys for each foreign key column of a credit."""
    ids = {"tconst": parse_ids(dump, "title"), "nconst": parse_ids(dump, "person")}
    return run_for_each_key(
        ids["tconst"].sparkSession, lambda column: key_set(ids[column], column), ids
    )


def principal_credits(
    title_principals: DataFrame, bridges: Sequence[str] = BRIDGE_TABLES
) -> DataFrame:
    """Return ``bridge``, ``tconst`` and ``nconst`` per principal credit; malformed IDs are null."""
    category = F.col("category")
    categories = [name for bridge in bridges for name in CREDIT_CATEGORIES[bridge]]
    bridge = first_true_name(
        {name: category.isin(*CREDIT_CATEGORIES[name]) for name in bridges}
    )
    return title_principals.filter(category.isin(categories)).select(
        bridge.alias("bridge"),
        TITLE_ID.parse(F.col("tconst")).alias("tconst"),
        PERSON_ID.parse(F.col("nconst")).alias("nconst"),
    )


def _crew_credits(title_crew: DataFrame, bridges: Sequence[str]) -> DataFrame:
    crew_lists = title_crew.select(
        TITLE_ID.parse(F.col("tconst")).alias("tconst"),
        *(F.col(CREW_LISTS[bridge]).alias(bridge) for bridge in bridges),
    ).unpivot("tconst", list(bridges), "bridge", "people")
    entries = crew_lists.withColumn("entry", F.explode(split_list(F.col("people"))))
    return entries.select(
        "bridge", "tconst", PERSON_ID.parse(F.col("entry")).alias("nconst")
    )


def distinct_credits(
    dump: Tables,
    bridges: Sequence[str] = BRIDGE_TABLES,
    parent_keys: Mapping[str, StagedFrame] | None = None,
) -> DataFrame:
    """Deduplicate parseable credits, flagging their sources as ``in_crew`` and ``in_principals``.

    IDs are compared numerically, so differently formatted copies of an ID yield one credit. Given
    ``parent_keys`` from :func:`credit_parent_keys`, a large dump is partitioned by title.
    """
    sources = {False: principal_credits(dump["title_principals"], bridges)}
    if crew_bridges := [bridge for bridge in bridges if bridge in CREW_LISTS]:
        sources[True] = _crew_credits(dump["title_crew"], crew_bridges)
    from_crew = F.col("from_crew")
    # Filter on an aggregate to prevent predicate pushdown, which would parse each ID again.
    has_valid_ids = F.bool_and(F.isnotnull("tconst") & F.isnotnull("nconst")).alias(
        "readable"
    )
    source_flags = F.bool_or(from_crew).alias("in_crew"), F.bool_or(~from_crew).alias(
        "in_principals"
    )
    entries = partition_by_parent(
        union_with_label(sources, "from_crew"), parent_keys or {}, "tconst"
    )
    credits = entries.groupBy("bridge", "tconst", "nconst")
    return credits.agg(*source_flags, has_valid_ids).filter("readable").drop("readable")


def flag_orphan_credits(
    dump: Tables, bridges: Sequence[str] = BRIDGE_TABLES
) -> DataFrame:
    """Return :func:`distinct_credits`, flagging those whose title or person is not in the dump."""
    parent_keys = credit_parent_keys(dump)
    credits = distinct_credits(dump, bridges, parent_keys).sortWithinPartitions(
        "bridge", "tconst"
    )
    return mark_orphans(stage_for_lookups(credits, parent_keys), parent_keys)


def clean_credits(
    dump: Tables, bridges: Sequence[str] = BRIDGE_TABLES
) -> dict[str, MaterializedValidation]:
    """Build the credit tables and reject orphans, scanning the largest raw file only once."""
    orphan_checks = {
        "unknown_title": is_orphan("tconst"),
        "unknown_person": is_orphan("nconst"),
    }
    credits = ValidationResult(
        flag_orphan_credits(dump, bridges),
        orphan_checks,
        rejected_as=("tconst", "nconst"),
    )
    return credits.settle_parts(F.col("bridge"), bridges)


def clean_table(dump: Tables, table: str) -> ValidationResult | MaterializedValidation:
    """Clean any one of the eight tables."""
    if table in BRIDGE_TABLES:
        return clean_credits(dump, [table])[table]
    return clean_genres(dump) if table == "has_genre" else clean_entities(dump, table)


def cleaning_counts(table: str, counts: ValidationCounts) -> dict[str, int]:
    """Map a table's validation counts to the fields of the cleaning report."""
    if table in BRIDGE_TABLES:
        return {
            "before_orphan_filter": counts.offered,
            "after_orphan_filter": counts.accepted,
        }
    return {"unreadable": counts.rejected, "rows": counts.accepted}


def clean_dump(spark: SparkSession, dump_dir: str, output_dir: str) -> Release:
    """Publish the eight cleaned tables as TSV with headers, and quarantine the rejected rows.

    The release also includes ``domains``, the row count of each distinct adult flag and genre. The
    report records its path and the number of distinct values.
    """
    lazy_dump = open_dump(
        spark, dump_dir, reread=[file.name for file in ENTITY_FILES.values()]
    )
    version, dump = run_in_parallel(
        spark,
        lambda: fingerprint_dump(spark, dump_dir),
        lambda: run_for_each_key(spark, lazy_dump.get, lazy_dump),
    )
    with new_release(spark, output_dir, "clean_dump") as release:

        def write_table(
            cleaned: ValidationResult | MaterializedValidation, table: str
        ) -> dict[str, int]:
            _, counts = run_in_parallel(
                spark,
                lambda: write_tsv(cleaned.accepted, release.path(table)),
                lambda: cleaned.quarantine(release.quarantine_path(table)),
            )
            return cleaning_counts(table, counts)

        def write_non_credit_tables() -> dict[str, dict[str, int]]:
            names = [name for name in CLEANED_TABLES if name not in BRIDGE_TABLES]
            return run_for_each_key(
                spark, lambda name: write_table(clean_table(dump, name), name), names
            )

        def write_credit_tables() -> dict[str, dict[str, int]]:
            cleaned = clean_credits(dump)
            return run_for_each_key(
                spark, lambda name: write_table(cleaned[name], name), BRIDGE_TABLES
            )

        credit_counts, non_credit_counts, domains = run_in_parallel(
            spark,
            write_credit_tables,
            write_non_credit_tables,
            lambda: _write_domains(dump, release),
        )
        table_counts = non_credit_counts | credit_counts
        release.report.update(
            source=dump_dir, version=version, tables=table_counts, domains=domains
        )
    return release


def _write_domains(dump: Tables, release: Release) -> dict[str, str | int]:
    arrays_df = aligned_rows(dump, TITLE_BASICS).select(
        F.array("is_adult").alias("is_adult"),
        split_list(F.col("genres")).alias("genres"),
    )
    values_df = arrays_df.unpivot([], arrays_df.columns, "column_name", "cells").select(
        "column_name", F.explode("cells").alias("value")
    )
    domains = values_df.groupBy(
        "column_name", nullify_missing(F.col("value")).alias("value")
    ).count()
    metric_cols = {"n_adult_flags": "is_adult", "n_genres": "genres"}
    observation = Observation()
    path = release.path("domains")
    distinct_counts = (
        F.count(F.when(F.col("column_name") == column, F.col("value"))).alias(name)
        for name, column in metric_cols.items()
    )
    domains.observe(observation, *distinct_counts).write.parquet(path)
    return {"path": path, **observation.get}


def open_cleaned(
    spark: SparkSession, input_dir: str, with_orphans: bool = False
) -> Tables:
    """Bulk-load cleaned tables by column position.

    ``input_dir`` is the output of :func:`clean_dump`, or contains a ``<table>.tsv`` for each table.
    ``with_orphans`` includes quarantined credits whose title or person is missing from the dump,
    since those may already exist in a stored catalogue.
    """
    published = PublishedOutput(spark, input_dir)

    def load_table(name: str) -> DataFrame:
        schema = TABLES[name].schema
        df = load_typed_tsv(
            spark, published.find(name) or f"{input_dir}/{name}.tsv", schema
        )
        if (
            with_orphans
            and name in BRIDGE_TABLES
            and (path := published.find(f"quarantine/{name}"))
        ):
            return df.unionByName(read_parquet(spark, path, schema))
        return df

    return LazyTables(CLEANED_TABLES, load_table)


def describe_cleaned(spark: SparkSession, cleaned: Tables) -> DataFrame:
    """Count rows, distinct titles and distinct people per table; null if the column is absent."""
    metric_cols = {"n_titles": "tconst", "n_people": "nconst"}
    null_long = F.lit(None).cast("long")

    def describe_table(name: str) -> DataFrame:
        id_cols = [
            column for column in metric_cols.values() if column in TABLES[name].columns
        ]
        ids = cleaned[name].select(F.posexplode(F.array(*id_cols)).alias("place", "id"))
        distinct_counts = {
            column: F.count_if(F.col("place") == index)
            for index, column in enumerate(id_cols)
        }
        return (
            ids.groupBy("place", "id")
            .count()
            .agg(
                F.zeroifnull(F.sum(F.when(F.col("place") == 0, F.col("count")))).alias(
                    "n_rows"
                ),
                *(
                    distinct_counts.get(column, null_long).alias(name)
                    for name, column in metric_cols.items()
                ),
            )
        )

    return union_with_label(
        run_for_each_key(spark, describe_table, cleaned), "output_name"
    )
