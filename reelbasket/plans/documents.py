"""Resolve the person IDs embedded in title documents, and denormalise credits by person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.model.documents import CREDIT_LISTS
from reelbasket.operators.foreign_keys import drop_orphans, is_orphan, mark_orphans
from reelbasket.operators.key_filters import KeyFilter
from reelbasket.operators.nesting import embed_lists, explode_lists
from reelbasket.operators.numbering import paginate
from reelbasket.operators.partitioning import KeyLayout, partition_by_key
from reelbasket.runtime.parallel import run_for_each_key
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.collections import StoredCollection
from reelbasket.sources.releases import Release, new_release
from reelbasket.sources.tables import Tables, write_parquet

FILMOGRAPHIES = "filmographies"
FILMOGRAPHY_SCHEMA = "nconst long, bridge string, page_number int, primary_name string, titles array<long>"

_ALL_LISTS = tuple(CREDIT_LISTS.values())


def listed_people(
    titles: DataFrame, list_names: Sequence[str] = _ALL_LISTS
) -> DataFrame:
    """Explode the given lists into ``tconst``, ``list_name`` and ``nconst``, skipping nulls."""
    return explode_lists(titles, "tconst", list_names, "nconst")


def unknown_people(collections: Tables) -> DataFrame:
    """Return the embedded IDs missing from the persons collection, with their count per list."""
    return (
        mark_orphans(listed_people(collections["titles"]), _known_people(collections))
        .filter(is_orphan("nconst"))
        .groupBy("tconst", "list_name", "nconst")
        .agg(F.count("*").alias("n_entries"))
    )


def referenced_people(
    titles: DataFrame, persons: StoredCollection, list_name: str
) -> DataFrame:
    """Return the people referenced in ``list_name``, with the number of titles referencing each.

    The referenced IDs are computed first and used to prune the scan of ``persons``.
    """
    entries = _distinct_list_entries(titles, list_name)
    key_filter = KeyFilter(
        entries.groupBy("nconst").agg(F.count("*").alias("n_titles")), "nconst"
    )
    people = persons.fetch(titles.sparkSession, key_filter)
    return people.select("nconst", "primary_name").join(
        key_filter.wanted.lookup, "nconst"
    )


def credit_names(collections: Tables) -> DataFrame:
    """Resolve each title's credit lists to distinct non-empty names, such as ``actor_names``."""
    titles = collections["titles"]
    entries = listed_people(titles)
    names = (
        collections["persons"]
        .select("nconst", "primary_name")
        .filter("primary_name != ''")
    )
    person_layout = KeyLayout.of(entries, "nconst")
    named_entries = partition_by_key(
        person_layout.join(entries, names), person_layout.n_rows, "tconst"
    )
    name_cols = {
        f"{name.removesuffix('s')}_names": F.when(
            F.col("list_name") == name, F.col("primary_name")
        )
        for name in _ALL_LISTS
    }
    return embed_lists(titles.select("tconst"), named_entries, "tconst", name_cols)


def normalise_credits(
    spark: SparkSession, collections: Tables, output_dir: str
) -> Release:
    """Publish the four credit tables derived from title documents, dropping unknown person IDs."""
    person_keys = _known_people(collections)
    with new_release(spark, output_dir, "normalise_credits") as release:

        def write_table(bridge: str) -> int:
            credits = _distinct_list_entries(
                collections["titles"], CREDIT_LISTS[bridge]
            )
            return write_parquet(
                drop_orphans(credits, person_keys), release.path(bridge)
            )

        release.report["rows"] = run_for_each_key(spark, write_table, CREDIT_LISTS)
    return release


def write_filmographies(
    spark: SparkSession, catalog: Tables, output_dir: str, page_size: int = 1_000
) -> Release:
    """Publish each person's non-adult titles by credit type, in pages of ``page_size``.

    Pagination bounds the document size, even for people with very many credits.
    """
    non_adult_titles = catalog["title"].filter(~F.col("is_adult"))
    credits = catalog["credit"].join(non_adult_titles, "tconst", "left_semi")
    pages = paginate(credits, ["nconst", "bridge"], "tconst", page_size, "titles")
    documents = pages.join(catalog["person"], "nconst").select(
        "nconst", "bridge", "page_number", "primary_name", "titles"
    )
    with new_release(spark, output_dir, "write_filmographies") as release:
        release.report["n_pages"] = write_parquet(
            documents, release.path(FILMOGRAPHIES)
        )
    return release


def _known_people(collections: Tables) -> dict[str, StagedFrame]:
    return {"nconst": stage(collections["persons"].select("nconst"))}


def _distinct_list_entries(titles: DataFrame, list_name: str) -> DataFrame:
    """Explode a list into distinct IDs per title. Deduplicating within a row avoids a shuffle."""
    return titles.select(
        "tconst", F.explode(F.array_distinct(list_name)).alias("nconst")
    ).dropna()
