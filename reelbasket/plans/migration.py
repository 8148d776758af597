"""Migration: denormalize the catalog into three validated document collections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.functions.arrays import collect_sorted_set
from reelbasket.model.documents import COLLECTIONS, CREDIT_LISTS, TITLES
from reelbasket.model.specs import Collection
from reelbasket.operators.constraints import column_violations
from reelbasket.operators.digests import compare_with_sources
from reelbasket.operators.frames import union_with_label, union_all
from reelbasket.operators.key_filters import KeyFilter
from reelbasket.operators.merge import diff_rows, merge_rows
from reelbasket.operators.nesting import embed_lists, explode_lists
from reelbasket.operators.partitioning import partition_by_key
from reelbasket.operators.screening import ValidationResult
from reelbasket.runtime.parallel import run_for_each_key, run_in_parallel
from reelbasket.runtime.staging import stage_table
from reelbasket.sources.collections import (
    TOMBSTONE_COLUMN,
    StoredCollection,
    open_collections,
    read_collection,
    write_collection,
    write_json_lines,
)
from reelbasket.sources.releases import Release, new_release
from reelbasket.sources.tables import Tables, read_parquet

JSON_EXPORT = "titles_json"
ACTION = "migrate_action"

_CHANGES = ("inserted", "rebuilt", "deleted")
_SOURCE_TABLES = {"titles": "title", "persons": "person", "ratings": "rating"}


def validate_source_rows(catalog: Tables, collection: Collection) -> ValidationResult:
    """Validate the source rows for a collection's documents.

    Embedded lists are valid by construction, so titles are validated before their lists are built.
    """
    rows = catalog[_SOURCE_TABLES[collection.name]]
    fields = [field for field in collection.fields if field.name in rows.columns]
    typed_columns = [F.col(field.name).cast(field.data_type) for field in fields]
    return ValidationResult(rows, column_violations(fields), accepted_as=typed_columns)


def embed_title_lists(titles: DataFrame, catalog: Tables) -> DataFrame:
    """Embed each title's genres and credited people, with one list per credit type."""
    credit_columns = {
        list_name: F.when(F.col("bridge") == bridge, F.col("nconst"))
        for bridge, list_name in CREDIT_LISTS.items()
    }
    titles = embed_lists(
        titles, catalog["has_genre"], "tconst", {"genres": F.col("genre_name")}
    )
    return embed_lists(titles, catalog["credit"], "tconst", credit_columns)


def migrate_collections(
    spark: SparkSession,
    catalog: Tables,
    output_dir: str,
    names: Iterable[str] = tuple(COLLECTIONS),
    source: str = "",
) -> Release:
    """Publish the named collections and quarantine invalid documents.

    Titles are also exported as JSON Lines. The report counts the documents read, rejected, prepared
    and read back from the written collection.
    """
    with new_release(spark, output_dir, "migrate_collections") as release:
        counts = run_for_each_key(
            spark,
            lambda name: _migrate_collection(
                spark, catalog, COLLECTIONS[name], release
            ),
            names,
        )
        release.report.update(source=source, collections=counts)
    return release


def _migrate_collection(
    spark: SparkSession, catalog: Tables, collection: Collection, release: Release
) -> dict[str, int]:
    validated = validate_source_rows(catalog, collection)
    path = release.path(collection.name)

    def write_documents() -> int:
        documents = validated.accepted
        if collection is TITLES:
            documents = embed_title_lists(documents, _children_by_title(catalog))
        write_collection(documents, collection, path)
        stored = read_collection(spark, collection, path)
        if collection is TITLES:
            write_json_lines(stored, collection, release.path(JSON_EXPORT))
        return stored.count()

    n_stored, counts = run_in_parallel(
        spark,
        write_documents,
        lambda: validated.quarantine(release.quarantine_path(collection.name)),
    )
    if n_stored != counts.accepted:
        raise RuntimeError(
            f"Prepared {counts.accepted} {collection.name} but stored {n_stored}."
        )
    return {
        "n_read": counts.offered,
        "n_rejected": counts.rejected,
        "n_prepared": counts.accepted,
        "n_stored": n_stored,
    }


def _children_by_title(catalog: Tables) -> Tables:
    """Partition the child tables by title id before nesting.

    Flat rows are several times smaller to shuffle than single-element lists.
    """
    children = {name: catalog[name] for name in ("has_genre", "credit")}
    return {
        name: partition_by_key(df, df.count(), "tconst")
        for name, df in children.items()
    }


def migrate_changed_titles(
    spark: SparkSession,
    catalog: Tables,
    stored: StoredCollection,
    output_dir: str,
    fold_after: int = 16,
) -> Release:
    """Incrementally update and publish the ``stored`` titles, building only changed documents.

    Candidate titles are found by comparing digests of the catalog rows and stored documents. Only
    their lists are collected and compared entry by entry. The release references the existing files
    for unchanged documents until ``fold_after`` change sets accumulate, then compacts them into a
    new copy. It also includes ``actions``, the action taken for every stored or current title.
    """
    validated = validate_source_rows(catalog, TITLES)
    before = stored.read(spark).select(*TITLES.columns)
    diff = stage_table(
        compare_with_sources(
            before, validated.accepted, _expected_entries(catalog), "tconst"
        )
    )
    candidate_ids = diff.frame.filter("is_current AND NOT agrees").select("tconst")
    candidates = KeyFilter(candidate_ids, "tconst")
    # A title that is not current was removed from the catalog or has become invalid.
    deleted = diff.frame.filter("NOT is_current").select(
        "tconst", F.lit("deleted").alias(ACTION)
    )
    rebuilt = _rebuild_title_documents(candidates, validated.accepted, catalog, before)
    action = F.col(ACTION)
    classified = stage_table(
        rebuilt.unionByName(deleted, allowMissingColumns=True),
        **{name: F.count_if(action == name) for name in _CHANGES},
    )
    n_changes = sum(classified.metrics.values())
    unchanged = diff.frame.filter("agrees").select(
        "tconst", F.lit("unchanged").alias(ACTION)
    )
    actions = unchanged.unionByName(classified.frame.drop("document"))
    with new_release(spark, output_dir, "migrate_changed_titles") as release:
        if n_changes:
            changes = classified.frame.filter(action != "unchanged")
            tombstone = (action == "deleted").alias(TOMBSTONE_COLUMN)
            stored = stored.with_changes(
                release, changes.select("tconst", "document.*", tombstone)
            )
        should_compact = n_changes > 0 and len(stored.changes) >= fold_after
        counts, *_ = run_in_parallel(
            spark,
            lambda: validated.quarantine(release.quarantine_path(TITLES.name)),
            lambda: stored.publish(spark, release, should_compact),
            lambda: actions.write.parquet(release.path("actions")),
        )
        release.report.update(
            classified.metrics,
            unchanged=diff.rows - n_changes,
            n_built=candidates.wanted.rows,
            n_rejected=counts.rejected,
            n_stored=diff.rows - classified.metrics["deleted"],
        )
    return release


def _rebuild_title_documents(
    ids: KeyFilter, titles: DataFrame, catalog: Tables, before: DataFrame
) -> DataFrame:
    """Rebuild the titles in ``ids`` and return each action, with the ``document`` if it changed."""
    children = {
        name: ids.matching(catalog[name], "tconst") for name in ("has_genre", "credit")
    }
    current = embed_title_lists(ids.matching(titles, "tconst"), children)
    merged = merge_rows(ids.matching(before, "tconst"), current, "tconst")
    action = F.col("merge_action")
    return merged.select(
        "tconst",
        F.when(action == "updated", "rebuilt").otherwise(action).alias(ACTION),
        F.when(action != "unchanged", F.struct(*TITLES.columns[1:])).alias("document"),
    )


def _expected_entries(catalog: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the expected credit and genre list entries as (title id, list name, value) rows."""
    credits = catalog["credit"].filter(F.col("bridge").isin(*CREDIT_LISTS))
    return (
        credits.replace(CREDIT_LISTS, subset="bridge").select(
            "tconst", "bridge", "nconst"
        ),
        catalog["has_genre"].select("tconst", F.lit("genres"), "genre_name"),
    )


def read_changed_titles(spark: SparkSession, release: Release) -> DataFrame:
    """Read the updated collection with ``migrate_action``. Deleted titles retain only their id."""
    actions = read_parquet(
        spark, release.path("actions"), f"tconst long, {ACTION} string"
    )
    return open_collections(spark, release.folder)[TITLES.name].join(
        actions, "tconst", "full"
    )


def reconcile_collections(spark: SparkSession, release: Release) -> DataFrame:
    """Return per-collection counts of rows read and rejected, stored documents and list entries."""

    def summarize(name: str, counts: dict[str, int]) -> DataFrame:
        collection = COLLECTIONS[name]
        n_entries = sum(map(F.size, collection.list_columns), F.lit(0).cast("long"))
        return read_collection(spark, collection, release.path(name)).agg(
            F.lit(name).alias("collection_name"),
            F.lit(counts["n_read"]).cast("long").alias("n_read"),
            F.lit(counts["n_rejected"]).cast("long").alias("n_rejected"),
            F.count("*").alias("n_stored"),
            F.zeroifnull(F.sum(n_entries)).alias("n_entries"),
        )

    return union_all(
        summarize(*entry) for entry in release.report["collections"].items()
    )


def stale_titles(catalog: Tables, titles: DataFrame) -> DataFrame:
    """Find differences between a titles collection and what a fresh migration would produce.

    Lists are compared as sets, ignoring order, duplicates and nulls. They are compared entry by
    entry to avoid collecting each title's cast into an array.
    """
    valid_titles = validate_source_rows(catalog, TITLES).accepted
    column_diffs = diff_rows(valid_titles, titles, "tconst").withColumn(
        "field", F.explode_outer("fields")
    )
    credits, genres = _expected_entries(catalog)
    list_diffs = union_all(
        _find_list_mismatches(
            expected, explode_lists(titles, "tconst", list_names, "entry")
        )
        for expected, list_names in (
            (credits, list(CREDIT_LISTS.values())),
            (genres, ["genres"]),
        )
    ).join(valid_titles, "tconst", "left_semi")
    diff_type = F.coalesce(F.max("finding"), F.lit("changed"))
    fields = F.when(diff_type == "changed", collect_sorted_set("field")).otherwise(
        F.array()
    )
    return (
        column_diffs.unionByName(list_diffs, allowMissingColumns=True)
        .groupBy("tconst")
        .agg(diff_type.alias("finding"), fields.alias("fields"))
    )


def _find_list_mismatches(*sides: DataFrame) -> DataFrame:
    """Return the ``tconst`` and ``field`` of each list with an entry present on only one side."""
    key_columns = ("tconst", "field", "entry")
    entries = union_with_label(
        {i: df.toDF(*key_columns).dropna() for i, df in enumerate(sides)}, "side"
    )
    flagged = entries.groupBy(*key_columns).agg(
        (F.min("side") == F.max("side")).alias("one_sided")
    )
    return flagged.filter("one_sided").select("tconst", "field").distinct()
