"""Mix sources to target weights, preferring higher-quality documents within each source.

A source whose target exceeds its word count is first repeated in full epochs. The remaining
fraction of an epoch is a weighted sample without replacement (Efraimidis and Spirakis, 2006):
each document's sampling key is an exponential variate divided by its quality weight, and the
smallest keys are selected until the budget is met.

Everything runs in the JVM. Neither the list of sources nor any one source's documents have to fit
in a task. Sampling keys are derived from hashes, so reruns and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.llm.expressions import (
    count_non_letters,
    let,
    share,
    text_or_empty,
    hash_to_uniform,
    split_words,
)
from reelbasket.llm.prefix_sums import with_exclusive_prefix_sum
from reelbasket.llm.selection import document_key, replicate_by_key
from reelbasket.operators.frames import literal_frame
from reelbasket.runtime.staging import stage_table

_MIN_QUALITY = 1e-3


@dataclass(frozen=True)
class Recipe:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources, in code point order with nulls last. The total target is ``budget``
    times the corpus word count. Each source is capped at ``max_epochs`` times its own word count,
    and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(
    docs: DataFrame, config: Recipe, quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row the mix includes.

    Returns ``doc_id``, its ``size`` in words, the ``source_size`` and ``target``, the sampled word
    count ``taken``, and ``source``, ``quality`` and ``copies``. Documents are never truncated, so a
    source can miss its target by up to half a document.

    ``quality`` is an expression over ``docs`` and defaults to :func:`prose_quality`; null and
    non-positive values are clamped to a small minimum. Null is treated as a separate source. Empty
    texts have size 0 and are never sampled. Duplicate rows are separate documents with the same
    sampling key, ties are broken by id, and empty input produces an empty result.
    """
    return _build_mix_plan(docs, config, quality).drop("key")


def mix_documents(
    docs: DataFrame, config: Recipe, quality: Column | None = None
) -> DataFrame:
    """Replicate each row of ``docs`` by its number of copies from :func:`plan_mix`."""
    sampled = _build_mix_plan(docs, config, quality).filter(F.col("copies") > 0)
    copies_by_key = sampled.groupBy("key").agg(F.sum("copies").alias("copies"))
    return replicate_by_key(docs, document_key("source"), copies_by_key)


def prose_quality(text: Column, words: Column) -> Column:
    """Return a quality weight up to 1 that strongly penalises symbol-heavy or repetitive text."""
    letter_ratio = 1 - share(count_non_letters(text), F.length(F.concat_ws("", words)))
    # On a log scale, the ratio of distinct words is nearly independent of text length.
    lexical_diversity = F.log(F.size(F.array_distinct(words)) + 2) / F.log(
        F.size(words) + 2
    )
    return F.pow(letter_ratio * lexical_diversity, 4)


def _build_mix_plan(
    docs: DataFrame, config: Recipe, quality: Column | None
) -> DataFrame:
    def compute_doc_stats(words: Column) -> Column:
        weight = prose_quality(text_or_empty(), words) if quality is None else quality
        weight = F.greatest(
            F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
        )
        return F.struct(
            F.size(words).cast("long").alias("size"), weight.alias("quality")
        )

    doc_stats = stage_table(
        docs.select(
            document_key("source"),
            F.struct("source").alias("origin"),
            F.monotonically_increasing_id().alias("row"),
            F.inline(F.array(let(split_words(text_or_empty()), compute_doc_stats))),
        )
    ).frame
    sources = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = stage_table(_with_targets(_with_weights(sources, config.weights), config))

    sampling_key = -F.log(hash_to_uniform(F.lit(config.seed), "key")) / F.col("quality")
    cumulative_sizes = with_exclusive_prefix_sum(
        doc_stats.withColumn("draw", sampling_key),
        "size",
        ["draw", "key", "row"],
        "before",
        ["origin"],
    )
    epochs = F.floor(share(F.col("target"), F.col("source_size")))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("before") + F.col("size") / 2 < remainder
    copies = F.when(F.col("size") > 0, epochs + is_sampled.cast("long")).otherwise(0)
    return cumulative_sizes.join(targets.lookup, "origin").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "origin.source",
        "quality",
        copies.alias("copies"),
        "key",
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = literal_frame(
            sources.sparkSession,
            (
                {"origin": {"source": name}, "weight": weight}
                for name, weight in weights.items()
            ),
            "origin struct<source: string>, weight double",
        )
        return sources.join(F.broadcast(weights_df), "origin", "left").fillna(
            {"weight": 0.0}
        )
    is_null_source = F.isnull("origin.source")
    staged_sources = stage_table(
        sources.withColumns({"unnamed": is_null_source, "n": F.lit(1)})
    )
    ranked = with_exclusive_prefix_sum(
        staged_sources.frame, "n", ["unnamed", "origin"], "rank"
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)])


def _with_targets(sources: DataFrame, config: Recipe) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling the budget by weight.

    Each pass caps the sources that exceed their limit and raises the words per unit of weight for
    the rest. This is Newton's method on a concave, piecewise linear function, so it converges
    exactly in a few passes.
    """
    sources = stage_table(sources.select("origin", "source_size", "weight")).frame
    cap = float(config.max_epochs) * F.col("source_size")
    words_per_weight, prev_n_uncapped = 0.0, math.inf
    while True:
        is_uncapped = words_per_weight * F.col("weight") <= cap
        total_words, capped_words, uncapped_weight, n_uncapped = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(~is_uncapped, F.col("source_size")))),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or n_uncapped >= prev_n_uncapped:
            break
        words_per_weight = (
            config.budget * total_words - config.max_epochs * capped_words
        ) / uncapped_weight
        prev_n_uncapped = n_uncapped
    target = F.least(words_per_weight * F.col("weight"), cap)
    return sources.select("origin", "source_size", target.alias("target"))
