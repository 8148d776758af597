"""Cheap estimates from sketches and samples, for sizing a job before running it in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.plans.mining import GENRE_THRESHOLDS, Thresholds, basket_itemsets
from reelbasket.plans.title_baskets import credited_names, list_baskets
from reelbasket.sources.tables import Tables

# 2**15 registers give a standard error below 0.6%.
_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 20_000


def people_per_genre(catalog: Tables) -> DataFrame:
    """Count credits (exact) and distinct people (HyperLogLog) per genre and credit table."""
    approx_people = F.hll_sketch_estimate(F.hll_sketch_agg("nconst", _SKETCH_BITS))
    return (
        catalog["credit"]
        .join(catalog["has_genre"].distinct(), "tconst")
        .groupBy("genre_name", "bridge")
        .agg(F.count("*").alias("n_credits"), approx_people.alias("approx_people"))
    )


def name_count_quantiles(
    catalog: Tables, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of titles per name for each credit table, to help choose ``min_count``."""
    probabilities = [value / 1000 for value in per_mille]
    quantiles = F.percentile_approx("n_titles", probabilities, _QUANTILE_ACCURACY)
    return (
        credited_names(catalog)
        .distinct()
        .groupBy("bridge", "item")
        .agg(F.count("*").alias("n_titles"))
        .groupBy("bridge")
        .agg(F.count("*").alias("n_names"), quantiles.alias("approx_titles"))
        .withColumn("per_mille", F.lit(list(per_mille)))
        .select(
            "bridge", "n_names", F.inline(F.arrays_zip("per_mille", "approx_titles"))
        )
        .select("bridge", "per_mille", "n_names", "approx_titles")
    )


def sampled_genre_itemsets(
    titles: DataFrame,
    sample_size: int = 50_000,
    thresholds: Thresholds = GENRE_THRESHOLDS,
) -> DataFrame:
    """Mine frequent genre itemsets from a sample of about ``sample_size`` title documents.

    Titles are sampled by a hash of their id, so the sample is deterministic and independent of
    partitioning.
    """
    baskets = list_baskets(titles, "genres")
    n_baskets = baskets.count()
    if n_baskets > sample_size:
        min_hash, n_hashes = -(2**63), 2**64
        hash_cutoff = min_hash + n_hashes * sample_size // n_baskets
        baskets = baskets.filter(F.xxhash64("basket") < hash_cutoff)
    return basket_itemsets(baskets, thresholds).sets.frame.select(
        "itemset",
        (F.col("freq") / F.col("n_baskets")).alias("approx_support"),
        F.col("n_baskets").alias("n_sampled"),
    )
