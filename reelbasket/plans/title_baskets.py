"""Build per-title baskets of genres or people from the tables or the documents.

``basket`` is always the title id. Adult titles are included if present in the source. People are
identified by name unless stated otherwise, so people who share a name become a single item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import to_sorted_set
from reelbasket.operators.baskets import collect_baskets
from reelbasket.operators.partitioning import KeyLayout, task_count
from reelbasket.sources.tables import Tables


def genre_memberships(catalog: Tables) -> DataFrame:
    """Return a (``basket``, ``item``) row for each genre of a title in the title table."""
    genres = catalog["has_genre"].join(catalog["title"], "tconst", "left_semi")
    return genres.select(
        F.col("tconst").alias("basket"), F.col("genre_name").alias("item")
    )


def genre_sets(catalog: Tables) -> DataFrame:
    """Collect the genres for each title id, including ids missing from the title table.

    Set size is bounded by the genre vocabulary, so the sets are safe to collect without pruning.
    """
    genres = catalog["has_genre"].select("tconst", "genre_name")
    return collect_baskets(genres.toDF("basket", "item"))


def genre_baskets(catalog: Tables, *title_columns: str) -> DataFrame:
    """Return the genre basket and ``title_columns`` for each existing title that has genres."""
    titles = catalog["title"].select(F.col("tconst").alias("basket"), *title_columns)
    return genre_sets(catalog).join(titles, "basket")


def list_baskets(titles: DataFrame, array_col: str, min_size: int = 1) -> DataFrame:
    """Deduplicate a title array column into baskets, keeping those with ``min_size`` or more items."""
    baskets = titles.select("tconst", to_sorted_set(F.col(array_col))).toDF(
        "basket", "items"
    )
    return baskets.filter(F.size("items") >= min_size)


def credited_names(catalog: Tables, table: str = "credit") -> DataFrame:
    """Return a (``basket``, ``item``) row for each credit of a named person on an existing title.

    ``table`` is one credit table, or ``credit`` for all of them with a ``bridge`` column. Large
    results are partitioned by title, so grouping by ``basket`` needs no further shuffle.
    """
    credits = catalog[table].withColumnRenamed("tconst", "basket")
    person_layout = KeyLayout.of(credits, "nconst")
    named = _join_person_names(credits, person_layout, catalog["person"])
    titles = catalog["title"].select(F.col("tconst").alias("basket"))
    return person_layout.on("basket").join(named, titles, "left_semi")


def listed_names(collections: Tables, array_col: str) -> DataFrame:
    """Explode person ids into (``basket``, ``item``) rows, dropping unknown or unnamed people."""
    entries = (
        collections["titles"]
        .select("tconst", F.explode(array_col))
        .toDF("basket", "nconst")
    )
    person_layout = KeyLayout.of(entries, "nconst")
    named = _join_person_names(entries, person_layout, collections["persons"])
    # Partition by title so that later aggregations by title shuffle only one row per title.
    n_tasks = task_count(named, person_layout.n_rows)
    return (
        named.repartition(n_tasks, "basket") if n_tasks else named.repartition("basket")
    )


def _join_person_names(
    credits: DataFrame, layout: KeyLayout, people: DataFrame
) -> DataFrame:
    names = people.select("nconst", F.col("primary_name").alias("item")).dropna()
    return layout.join(credits, names).drop("nconst")
