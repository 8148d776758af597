"""Views of frequent itemsets: basket matches, rankings, closed itemsets and Apriori candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import contains_all, leave_one_out_subsets
from reelbasket.operators.bitmaps import BasketBitmaps, next_level_candidates
from reelbasket.operators.frames import union_all
from reelbasket.operators.item_codes import ItemCodes
from reelbasket.operators.itemsets import FrequentItemsets
from reelbasket.operators.numbering import top_k_rows
from reelbasket.runtime.staging import StagedFrame, stage


def match_itemsets(baskets: DataFrame, itemsets: StagedFrame) -> DataFrame:
    """Join each basket to the rows of ``itemsets`` whose non-empty ``itemset`` it contains.

    The join key is the itemset's last item, so a basket is only compared with itemsets that end in
    one of its own items.
    """
    keyed_itemsets = itemsets.lookup.withColumn("_anchor", F.element_at("itemset", -1))
    return (
        baskets.withColumn("_anchor", F.explode("items"))
        .join(keyed_itemsets, "_anchor")
        .filter(contains_all(F.col("items"), F.col("itemset")))
        .drop("_anchor")
    )


def most_frequent(itemsets: FrequentItemsets, k: int) -> DataFrame:
    """Return the ``k`` most frequent itemsets, ranked in ``place`` with ties broken by itemset."""
    return top_k_rows(itemsets.with_support(), [F.desc("freq"), F.asc("itemset")], k)


def closed_itemsets(itemsets: FrequentItemsets) -> DataFrame:
    """Return the itemsets that have no superset with the same frequency.

    ``is_maximal`` flags those with no frequent superset at all. Frequency never increases as an
    itemset grows, so only supersets with one extra item need to be checked.
    """
    itemsets_df = itemsets.sets.frame
    segment_cols = itemsets.by
    superset_freqs = itemsets_df.select(
        *segment_cols,
        F.explode(leave_one_out_subsets(F.col("itemset"))).alias("itemset"),
        F.col("freq").alias("superset_freq"),
    )
    return (
        itemsets_df.unionByName(superset_freqs, allowMissingColumns=True)
        .groupBy(*segment_cols, "itemset")
        .agg(F.max("freq").alias("freq"), F.max("superset_freq").alias("superset_freq"))
        .filter(F.col("freq") > F.zeroifnull("superset_freq"))
        .select(
            *segment_cols,
            "itemset",
            "freq",
            F.col("superset_freq").isNull().alias("is_maximal"),
        )
    )


def apriori_candidates(itemsets: FrequentItemsets) -> DataFrame:
    """Generate and count the candidates at every Apriori level (Agrawal and Srikant, VLDB 1994).

    Level 1 contains every item; level k + 1 contains the itemsets whose subsets of size k are all
    frequent. All levels are generated at once from the frequent itemsets and counted together using
    basket bitmaps.
    """
    if itemsets.by:
        raise ValueError("Candidates are only listed for unsegmented baskets.")
    baskets = itemsets.baskets.frame
    itemsets_df = itemsets.sets.frame
    candidates = stage(next_level_candidates(itemsets.sets)).frame
    frequent_items = itemsets_df.filter(F.size("itemset") == 1)
    codes = ItemCodes(frequent_items.select(F.get("itemset", 0).alias("item"), "freq"))
    bitmaps = BasketBitmaps(stage(codes.merged_baskets(baskets)))
    candidate_counts = bitmaps.count(
        codes.encode(candidates.withColumn("codes", candidates[0]), "codes"), "codes"
    )
    basket_items = baskets.select(F.explode("items").alias("item"), "weight")
    occurrences = union_all(
        [
            basket_items.select(F.array("item").alias("itemset"), "weight"),
            candidate_counts.select("itemset", F.col("freq").alias("weight")),
            candidates.withColumn("weight", F.lit(0)),
        ]
    )
    return (
        occurrences.groupBy("itemset")
        .agg(F.sum("weight").alias("freq"))
        .join(itemsets.sets.lookup.select("itemset", "n_baskets"), "itemset", "left")
        .select(
            "itemset",
            F.size("itemset").alias("set_size"),
            "freq",
            F.try_divide("freq", F.lit(itemsets.n_baskets)).alias("support"),
            F.col("n_baskets").isNotNull().alias("is_frequent"),
        )
    )
