"""Genre basket analyses: segments, rule drift, threshold sweeps, ratings and cluster profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.ratios import meets_min_ratio
from reelbasket.model.catalog import GENRES
from reelbasket.operators.clustering import cluster_baskets
from reelbasket.operators.encoding import encode_dense
from reelbasket.operators.frames import union_all
from reelbasket.operators.itemset_views import match_itemsets
from reelbasket.operators.itemsets import frequent_itemsets
from reelbasket.operators.rules import RULE_COLUMNS, association_rules, suggest_items
from reelbasket.plans.mining import GENRE_THRESHOLDS, Thresholds, basket_itemsets
from reelbasket.plans.title_baskets import (
    genre_baskets,
    genre_memberships,
    list_baskets,
)
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import stage
from reelbasket.sources.tables import Tables

# In a small segment, relative support alone would make a single title's genres frequent.
SMALL_SAMPLE_THRESHOLDS = replace(GENRE_THRESHOLDS, min_freq=5)


def one_hot_genres(catalog: Tables) -> DataFrame:
    """One-hot encode ``GENRES`` as columns such as ``genre_sci_fi`` for each title with genres."""
    columns = {f"genre_{genre.lower().replace('-', '_')}": genre for genre in GENRES}
    return encode_dense(genre_memberships(catalog), columns).withColumnRenamed(
        "basket", "tconst"
    )


def rules_by_segment(
    catalog: Tables, thresholds: Thresholds = SMALL_SAMPLE_THRESHOLDS
) -> DataFrame:
    """Mine genre rules per title type and decade. All segments share the same passes."""
    year = F.col("start_year")
    baskets = (
        genre_baskets(catalog, "title_type", "start_year")
        .filter(year.isNotNull())
        .withColumn("decade", year - F.pmod(year, F.lit(10)))
    )
    itemsets = basket_itemsets(baskets, thresholds, by=("title_type", "decade"))
    rules = association_rules(itemsets, thresholds.min_confidence)
    return rules.select(*itemsets.by, *RULE_COLUMNS)


def rule_drift(
    catalog: Tables, cutoff_year: int = 2015, thresholds: Thresholds = GENRE_THRESHOLDS
) -> DataFrame:
    """Mine rules from older titles, adding ``new_support`` and ``new_confidence`` on newer ones."""
    is_new = F.col("start_year") >= cutoff_year
    weighted_baskets = (
        genre_baskets(catalog, "start_year")
        .groupBy("items")
        .agg(
            F.count_if(~is_new).alias("weight"), F.count_if(is_new).alias("new_weight")
        )
    )
    itemsets = frequent_itemsets(
        weighted_baskets, thresholds.min_support, thresholds.min_freq
    )
    baskets = itemsets.baskets.frame
    n_new = baskets.agg(F.sum("new_weight")).first()[0]
    # Every frequent itemset occurs in an old basket, so it gets a row even if its new count is 0.
    new_counts = stage(
        match_itemsets(baskets, itemsets.sets).groupBy("itemset").sum("new_weight")
    )
    return (
        association_rules(itemsets, thresholds.min_confidence)
        .withColumn("itemset", F.sort_array(F.concat("antecedents", "consequents")))
        .join(new_counts.lookup.toDF("itemset", "new_freq"), "itemset")
        .join(
            new_counts.lookup.toDF("antecedents", "new_antecedent_freq"), "antecedents"
        )
        .select(
            *RULE_COLUMNS,
            F.try_divide("new_freq", F.lit(n_new or 0)).alias("new_support"),
            F.try_divide("new_freq", "new_antecedent_freq").alias("new_confidence"),
        )
    )


def threshold_sweep(
    catalog: Tables,
    supports_per_mille: Sequence[int] = (1, 5, 10, 50),
    confidences_percent: Sequence[int] = (30, 50, 80),
    min_freq: int = 5,
) -> DataFrame:
    """Count genre itemsets and rules per threshold pair, mining once at the lowest thresholds."""
    min_thresholds = Thresholds(
        Fraction(min(supports_per_mille), 1000),
        Fraction(min(confidences_percent), 100),
        min_freq=min_freq,
    )
    itemsets = basket_itemsets(genre_baskets(catalog), min_thresholds)
    freq = F.col("freq")
    antecedent_freq = F.col("antecedent_freq")
    itemsets_and_rules = union_all(
        df.select("freq", "n_baskets", "antecedent_freq")
        for df in (
            itemsets.sets.frame.withColumn("antecedent_freq", F.lit(None)),
            association_rules(itemsets, min_thresholds.min_confidence),
        )
    )

    def count_at(per_mille: int, percent: int) -> Column:
        meets_support = meets_min_ratio(
            freq, F.col("n_baskets"), Fraction(per_mille, 1000)
        )
        meets_confidence = meets_min_ratio(
            freq, antecedent_freq, Fraction(percent, 100)
        )
        return F.struct(
            F.lit(per_mille).alias("support_per_mille"),
            F.lit(percent).alias("confidence_percent"),
            F.count_if(meets_support & antecedent_freq.isNull()).alias("n_itemsets"),
            F.count_if(meets_support & meets_confidence).alias("n_rules"),
        )

    counts = [
        count_at(*pair) for pair in product(supports_per_mille, confidences_percent)
    ]
    return itemsets_and_rules.agg(F.array(*counts).alias("outcomes")).select(
        F.inline("outcomes")
    )


def suggest_genres(
    catalog: Tables, titles: DataFrame, thresholds: Thresholds = GENRE_THRESHOLDS
) -> DataFrame:
    """Suggest missing genres for each title document, using rules mined from the catalog."""
    itemsets = basket_itemsets(genre_baskets(catalog), thresholds)
    rules = association_rules(itemsets, thresholds.min_confidence)
    suggestions = suggest_items(list_baskets(titles, "genres"), rules)
    return suggestions.toDF("tconst", "genre_name", "confidence")


def combination_ratings(
    catalog: Tables, thresholds: Thresholds = GENRE_THRESHOLDS
) -> DataFrame:
    """Compute the unweighted and vote-weighted mean title rating per frequent genre itemset.

    Ratings are pre-aggregated per distinct basket as decimals, keeping the sums small and exact.
    """
    rating = F.col("average_rating").cast("decimal(12,1)")
    votes = F.col("num_votes")
    weighted_baskets = (
        genre_baskets(catalog)
        .join(catalog["rating"].withColumnRenamed("tconst", "basket"), "basket", "left")
        .groupBy("items")
        .agg(
            F.count("*").alias("weight"),
            F.count(rating).alias("n_rated"),
            F.zeroifnull(F.sum(votes)).alias("total_votes"),
            F.sum(rating).alias("points"),
            F.sum(rating * votes).alias("voted_points"),
        )
    )
    itemsets = frequent_itemsets(
        weighted_baskets, thresholds.min_support, thresholds.min_freq
    )

    def mean(sum_column: str, count_column: str) -> Column:
        return F.try_divide(F.sum(sum_column).cast("double"), F.sum(count_column))

    return (
        match_itemsets(itemsets.baskets.frame, itemsets.sets)
        .groupBy("itemset", "freq")
        .agg(
            F.sum("n_rated").alias("n_rated"),
            F.sum("total_votes").alias("total_votes"),
            mean("points", "n_rated").alias("mean_rating"),
            mean("voted_points", "total_votes").alias("weighted_rating"),
        )
    )


def genre_profiles(catalog: Tables, profiles_path: str, k: int = 8) -> DataFrame:
    """Assign each title with genres to one of ``k`` clusters, and report their sizes and means.

    The means of all genres are written to ``profiles_path``. The report includes that path and
    the means of the genres in ``GENRES``.
    """
    clustering = cluster_baskets(genre_baskets(catalog), k)
    clustering.profiles.write.parquet(profiles_path)
    known_genre_mean = F.when(F.col("item").isin(*GENRES), F.struct("item", "mean"))
    clusters = clustering.profiles.groupBy("cluster_id", "size").agg(
        F.count("*").alias("n_genres"),
        F.map_from_entries(F.sort_array(F.collect_list(known_genre_mean))).alias(
            "mean"
        ),
    )
    profiles = [row.asDict() for row in clusters.sort("cluster_id").take(k)]
    report("genre_profiles", {"clusters": profiles, "path": profiles_path})
    return clustering.assignments.withColumnRenamed("basket", "tconst")
