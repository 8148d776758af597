"""Career summaries that rebuild the fields dropped from the raw person data during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import array_or_empty
from reelbasket.functions.ratios import Ratio
from reelbasket.model.catalog import BRIDGE_TABLES
from reelbasket.operators.numbering import top_k_per_key
from reelbasket.operators.sequences import frequent_sequences
from reelbasket.plans.title_baskets import genre_baskets
from reelbasket.runtime.staging import stage_table
from reelbasket.sources.tables import Tables


def person_profiles(catalog: Tables, n_known_for: int = 4) -> DataFrame:
    """Return each person's title counts, active years, professions, best-known titles and rating.

    A title counts once regardless of how many credits the person has on it. Professions are credit
    table names, most frequent first. Best-known titles are those with the most votes, and the
    rating is the vote-weighted mean of the person's titles. A prolific person's titles are never
    collected in one task: partial aggregation and top-k pruning run before the shuffle.
    """
    years = catalog["title"].select("tconst", "start_year")
    titles = years.join(catalog["rating"], "tconst", "left")
    bridge = F.col("bridge")
    votes = F.col("num_votes")
    person_titles = stage_table(
        catalog["credit"]
        .filter(bridge.isin(*BRIDGE_TABLES))
        .groupBy("nconst", "tconst")
        .agg(*(F.bool_or(bridge == name).alias(name) for name in BRIDGE_TABLES))
        .join(stage_table(titles).lookup, "tconst")
    ).frame

    role_counts = (
        F.struct((-F.count_if(b)).alias("negated"), F.lit(b).alias("name"))
        for b in BRIDGE_TABLES
    )
    professions = F.filter(
        F.sort_array(F.array(*role_counts)), lambda role: role["negated"] < 0
    )["name"]
    vote_weight = F.when(votes > 0, votes)
    weighted_sum = F.sum(F.col("average_rating").cast("decimal(12,1)") * vote_weight)
    careers = person_titles.groupBy("nconst").agg(
        F.count("*").alias("n_titles"),
        F.count(votes).alias("n_rated"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        professions.alias("professions"),
        (weighted_sum.cast("double") / F.sum(vote_weight)).alias("weighted_rating"),
    )
    rated_titles = person_titles.filter(votes.isNotNull()).select(
        "nconst", "tconst", "num_votes"
    )
    best_known = (
        top_k_per_key(rated_titles, ["nconst"], [votes.desc(), "tconst"], n_known_for)
        .groupBy("nconst")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "tconst")))["tconst"].alias(
                "known_for"
            )
        )
    )
    return (
        catalog["person"]
        .join(careers, "nconst", "left")
        .join(best_known, "nconst", "left")
        .select(
            "nconst",
            "primary_name",
            *(F.zeroifnull(name).alias(name) for name in ("n_titles", "n_rated")),
            "first_year",
            "last_year",
            *(
                array_or_empty(F.col(name)).alias(name)
                for name in ("professions", "known_for")
            ),
            "weighted_rating",
        )
    )


def genre_sequences(
    catalog: Tables, min_support: Ratio = 0.01, min_people: int = 5
) -> DataFrame:
    """Find frequent sequences of ``genres``, ordered by a person's first credit in each genre.

    Years must strictly increase within a sequence. Titles without a year are ignored, and support
    is relative to the people with at least one dated credit in any genre.
    """
    dated_titles = (
        genre_baskets(catalog, "start_year")
        .dropna()
        .withColumnRenamed("basket", "tconst")
    )
    credits = catalog["credit"].join(stage_table(dated_titles).lookup, "tconst")
    events = credits.select("nconst", F.explode("items"), "start_year").toDF(
        "owner", "item", "time"
    )
    sequences = frequent_sequences(events, min_support, min_people)
    return sequences.withColumnsRenamed({"path": "genres", "freq": "n_people"})
