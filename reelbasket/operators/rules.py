"""Association rules from frequent itemsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import subset_from_mask, subset_masks
from reelbasket.functions.ratios import Ratio, meets_min_ratio, ratio_sort_key
from reelbasket.operators.frames import repartition_for_fanout, union_all
from reelbasket.operators.itemset_views import match_itemsets
from reelbasket.operators.itemsets import FrequentItemsets
from reelbasket.operators.numbering import top_k_rows
from reelbasket.runtime.staging import StagedFrame, stage, stage_table

RULE_COLUMNS = ("antecedents", "consequents", "support", "confidence", "lift")

# Up to this many candidate splits, all levels run in one plan that carries accepted rules forward.
# Above it, each level is materialized. Both paths evaluate the same candidate consequents.
_FEW_SPLITS = 50_000

# Reused at every level. A SQL string costs one JVM call; the equivalent Column costs dozens.
_SINGLE_BITS = "transform(itemset, (item, place) -> shiftleft(1L, place))"
_ANTECEDENTS = (
    "filter(itemset, (item, place) -> getbit(mask, place) = 0) AS antecedents"
)
_CONSEQUENTS = (
    "filter(itemset, (item, place) -> getbit(mask, place) = 1) AS consequents"
)


def association_rules(itemsets: FrequentItemsets, min_confidence: Ratio) -> DataFrame:
    """Generate all rules from the frequent itemsets that meet ``min_confidence``.

    Both sides are non-empty and, unlike in MLlib, both may contain multiple items. The output has
    the segment columns, :data:`RULE_COLUMNS` and the underlying counts: ``freq``,
    ``antecedent_freq``, ``consequent_freq`` and ``n_baskets``.
    """
    confident_rules = _confident_splits(itemsets, min_confidence).select(
        *itemsets.by,
        "antecedents",
        F.expr(_CONSEQUENTS),
        "freq",
        "n_baskets",
        "antecedent_freq",
    )
    with_consequent_freq = _frequency_lookup(itemsets, "consequents", "consequent_freq")
    return with_consequent_freq(confident_rules).selectExpr(
        "*",
        "freq / n_baskets AS support",
        "freq / antecedent_freq AS confidence",
        "freq / antecedent_freq * n_baskets / consequent_freq AS lift",
    )


def _confident_splits(itemsets: FrequentItemsets, min_confidence: Ratio) -> DataFrame:
    """Return one row per itemset and consequent bitmask (``mask``) that meets ``min_confidence``.

    Moving an item to the consequent never increases confidence. Consequents therefore grow by one
    item per level, and a candidate is evaluated only if all of its subsets met the threshold
    (Agrawal and Srikant, VLDB 1994).
    """
    sets, n_items = itemsets.sets, F.size("itemset")
    itemset_cols = [
        F.col(name) for name in (*itemsets.by, "itemset", "freq", "n_baskets")
    ]
    n_splits, max_size = (sets.metrics[name] or 0 for name in ("n_subsets", "longest"))
    with_antecedent_freq = _frequency_lookup(itemsets, "antecedents", "antecedent_freq")
    is_confident = meets_min_ratio(
        F.col("freq"), F.col("antecedent_freq"), min_confidence
    )

    def evaluate_candidates(df: DataFrame, masks_sql: str) -> DataFrame:
        splits = df.select(*itemset_cols, F.expr(f"explode({masks_sql}) AS mask"))
        return _passing_splits(splits, with_antecedent_freq, is_confident)

    def collect_masks(splits: DataFrame) -> DataFrame:
        return splits.groupBy(itemset_cols).agg(F.expr("collect_list(mask) AS passed"))

    completed_levels = []
    accepted = evaluate_candidates(sets.frame.filter(n_items > 1), _SINGLE_BITS)
    for size in range(2, max_size):
        candidates_sql = _consequents_of_size(size)
        if n_splits <= _FEW_SPLITS:
            accepted = evaluate_candidates(
                collect_masks(accepted), f"concat(passed, {candidates_sql})"
            )
            continue
        level = stage_table(accepted, n_proposed=F.sum(F.when(n_items > size, n_items)))
        if not level.metrics["n_proposed"]:
            return union_all([*completed_levels, level.frame])
        completed_levels.append(level.frame)
        extendable = repartition_for_fanout(
            level.frame.filter(n_items > size),
            level.metrics["n_proposed"],
            *itemset_cols,
        )
        accepted = evaluate_candidates(collect_masks(extendable), candidates_sql)
    return union_all([*completed_levels, accepted])


def _passing_splits(
    splits: DataFrame,
    with_antecedent_freq: Callable[[DataFrame], DataFrame],
    is_confident: Column,
) -> DataFrame:
    return with_antecedent_freq(splits.selectExpr("*", _ANTECEDENTS)).filter(
        is_confident
    )


def _frequency_lookup(
    itemsets: FrequentItemsets, side: str, output_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins the frequency of one ``side`` onto rules as ``output_col``.

    Every subset of a frequent itemset is frequent, so the inner join drops no rules.
    """
    join_keys = [*itemsets.by, side]
    counts = itemsets.sets.lookup.select(*itemsets.by, "itemset", "freq").toDF(
        *join_keys, output_col
    )
    return lambda rules: rules.join(counts, join_keys)


def _consequents_of_size(size: int) -> str:
    """Build SQL for the candidate masks with ``size`` bits set that leave a non-empty antecedent.

    Each mask in ``passed`` with ``size - 1`` bits set is extended by one bit, so a candidate is
    generated ``size`` times only if all of its immediate subsets passed. The rest are pruned.
    """
    subsets = f"filter(passed, part -> bit_count(part) = {size - 1} AND size(itemset) > {size})"
    candidates = f"flatten(transform({_SINGLE_BITS}, bit -> transform({subsets}, part -> part | bit)))"
    repeated = f"filter(ordered, (proposal, place) -> get(ordered, place + {size - 1}) = proposal)"
    return f"transform(array(sort_array({candidates})), ordered -> {repeated})[0]"


def strongest_rules(rules: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rules by confidence, lift and support.

    Ties are broken by antecedents, then consequents. Metrics are compared using the underlying
    counts, so rounding never affects the ranking: at equal confidence, the less frequent
    consequent has the higher lift.
    """
    order_by = [
        ratio_sort_key(F.col("freq"), F.col("antecedent_freq")).desc(),
        F.asc("consequent_freq"),
        F.desc("freq"),
        F.asc("antecedents"),
        F.asc("consequents"),
    ]
    return top_k_rows(rules, order_by, k).select("place", *RULE_COLUMNS)


def interest_measures(rules: DataFrame) -> DataFrame:
    """Return the rules with the support of each side, ``leverage`` and ``conviction``.

    Leverage is the observed support minus the support expected if the sides were independent.
    Conviction is the ratio of the rule's expected failure rate under independence to its observed
    failure rate, and is null when confidence is 1.
    """
    antecedent_support, consequent_support = (
        F.col(f"{side}_freq") / F.col("n_baskets")
        for side in ("antecedent", "consequent")
    )
    return rules.select(
        *RULE_COLUMNS,
        antecedent_support.alias("antecedent_support"),
        consequent_support.alias("consequent_support"),
        (F.col("support") - antecedent_support * consequent_support).alias("leverage"),
        F.try_divide(1 - consequent_support, 1 - F.col("confidence")).alias(
            "conviction"
        ),
    )


def productive_rules(rules: StagedFrame) -> DataFrame:
    """Keep the rules with higher confidence than all of their sub-rules.

    A sub-rule has the same consequents and a proper subset of the antecedents. Any sub-rule with
    equal or higher confidence also meets the thresholds, so it is present in ``rules`` (Bayardo,
    Agrawal and Gunopulos, ICDE 1999). Improving on the sub-rule with no antecedents is equivalent
    to a lift above 1.
    """
    antecedents = F.col("antecedents")
    confidence_key = ratio_sort_key(F.col("freq"), F.col("antecedent_freq"))
    subrules = rules.lookup.select(
        antecedents.alias("fewer"), "consequents", confidence_key.alias("rival")
    )
    return (
        rules.frame.filter(
            confidence_key
            > ratio_sort_key(F.col("consequent_freq"), F.col("n_baskets"))
        )
        .withColumn("mask", F.explode_outer(subset_masks(antecedents, proper=True)))
        .withColumn("fewer", subset_from_mask(antecedents, F.col("mask")))
        .join(subrules, ["fewer", "consequents"], "left")
        .groupBy(*RULE_COLUMNS)
        .agg(F.count_if(F.col("rival") >= confidence_key).alias("n_as_good"))
        .filter(F.col("n_as_good") == 0)
        .select(*RULE_COLUMNS)
    )


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend items missing from each ``basket``, with the highest matching rule ``confidence``.

    Rules are applied once per distinct basket.
    """
    single_item_rules = stage(
        rules.filter(F.size("consequents") == 1).select(
            F.col("antecedents").alias("itemset"),
            F.element_at("consequents", 1).alias("item"),
            "confidence",
        )
    )
    suggestions = stage(
        match_itemsets(baskets.select("items").distinct(), single_item_rules)
        .filter(~F.array_contains("items", F.col("item")))
        .groupBy("items", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    return baskets.join(suggestions.lookup, "items").select(
        "basket", "item", "confidence"
    )
