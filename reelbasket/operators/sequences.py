"""Sequential pattern mining over each owner's first occurrence of each item.

Implements PrefixSpan (Pei et al., ICDE 2001) on weighted rows. Each row of the projected database
holds a frequent prefix and a remaining suffix, and identical rows are merged. MLlib's version would
also enumerate sets of simultaneous items, which have no order and can be exponential in number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.functions.arrays import collect_sorted_set
from reelbasket.functions.ratios import Ratio, min_count_for_ratio
from reelbasket.operators.frames import repartition_for_fanout, union_all
from reelbasket.runtime.staging import stage, stage_table


def frequent_sequences(
    events: DataFrame, min_support: Ratio, min_freq: int = 1
) -> DataFrame:
    """Find every frequent sequence (``path``) of two or more items, with no length limit.

    ``events`` has the columns ``owner``, ``item`` and ``time``; rows with a null are ignored. An
    owner supports a sequence if the first occurrences of its items have strictly increasing times.
    ``freq`` counts the supporting owners, ``support`` is their fraction of all owners, and
    ``confidence`` is their fraction of the owners who support the sequence without its last item.
    """
    first_events = stage_table(
        events.dropna().groupBy("owner", "item").agg(F.min("time").alias("time"))
    )
    n_owners = first_events.frame.select("owner").distinct().count()
    is_frequent = F.col("freq") >= max(
        min_freq, min_count_for_ratio(n_owners, min_support)
    )
    frequent_items = stage(
        first_events.frame.groupBy("item")
        .agg(F.count("*").alias("freq"))
        .filter(is_frequent)
    )
    projected_db = (
        first_events.frame.join(frequent_items.lookup, "item", "left_semi")
        .groupBy("owner", "time")
        .agg(collect_sorted_set("item").alias("items"))
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("time", "items")))["items"].alias(
                "steps"
            )
        )
        .groupBy("steps")
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {"path": F.slice(F.get("steps", 0), 1, 0), "n_before": F.lit(n_owners)}
        )
    )

    patterns_by_level = []
    while True:
        level = stage_table(projected_db, n_entries=F.sum(F.size(F.flatten("steps"))))
        if patterns_by_level and not level.rows:
            break
        candidates = (
            repartition_for_fanout(
                level.frame, level.metrics["n_entries"], "path", "steps"
            )
            .select("*", F.posexplode("steps").alias("step", "items"))
            .withColumn("item", F.explode("items"))
            .withColumn("path", F.array_append("path", F.col("item")))
        )
        counts = candidates.groupBy("path", "n_before").agg(
            F.sum("weight").alias("freq")
        )
        patterns = stage(counts.filter(is_frequent))
        patterns_by_level.append(patterns.frame)
        suffix_length = F.size("steps") - F.col("step") - 1
        suffix = F.slice("steps", F.col("step") + 2, suffix_length).alias("steps")
        projected_db = (
            candidates.filter(suffix_length > 0)
            .join(patterns.lookup.drop("n_before"), "path")
            .groupBy("path", F.col("freq").alias("n_before"), suffix)
            .agg(F.sum("weight").alias("weight"))
        )
    sequences = union_all(patterns_by_level).filter(F.size("path") > 1)
    return sequences.select(
        "path",
        "freq",
        F.try_divide("freq", F.lit(n_owners)).alias("support"),
        (F.col("freq") / F.col("n_before")).alias("confidence"),
    )
