"""Quality filters with adaptive thresholds per language and source.

Baselines vary: German words are longer than English ones, and source code is full of symbols.
Metrics are computed once per text, each signal is summarised in a quantile sketch per language and
source, and a document is rejected only if it is an extreme outlier within that peer group. Unlike
a percentile cutoff, these outlier fences remove nothing from a clean source.

Everything runs in the JVM, and only the metrics are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.llm import quantile_sketch
from reelbasket.llm.expressions import (
    ASCII_SPACE,
    count_non_letters,
    let,
    index_range,
    share,
    text_or_empty,
    split_words,
)
from reelbasket.llm.selection import document_key, exclude_by_key
from reelbasket.runtime.staging import stage_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_START_BITS = 31
# Measure spread at the quartiles so it is robust while under 25% of the texts are low quality.
_QUANTILE_LEVELS = {"low": 0.25, "median": 0.5, "high": 0.75}
# The median needs far fewer samples to estimate than the spread, so it gets a weaker prior.
_MEDIAN_PRIOR_RATIO = 0.1


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. High outliers are flagged, and low ones too if ``two_sided``.

    ``flat_spread`` is the fallback when the observed spread is zero, as when most peers score zero.
    ``events`` names the column that counts the underlying occurrences, if ``part`` does not.
    """

    name: str
    part: str
    whole: str
    flat_spread: float
    two_sided: bool = False
    events: str | None = None

    @property
    def value(self) -> Column:
        return share(F.col(self.part), F.col(self.whole))

    @property
    def noise(self) -> Column:
        """The standard error of the value, which keeps a single occurrence from being flagged."""
        return self.value / F.sqrt(
            F.greatest(F.col(self.events or self.part), F.lit(1))
        )


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.35, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.008),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.025),
    QualitySignal("echoes", "n_echo_words", "n_words", 0.015),
    QualitySignal(
        "duplicate_lines", "dup_line_chars", "word_chars", 0.04, events="n_dup_lines"
    ),
)


def evaluate_quality(
    docs: DataFrame, fence: float = 18.0, prior_peers: float = 100
) -> DataFrame:
    """Return each row's ``doc_id`` and metrics, with ``base_failed``, ``outliers`` and ``kept``.

    ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words.
    ``outliers`` lists the signals whose distance from the peer median exceeds ``fence`` times the
    spread on that side, plus their standard error. Ratios vary more in short texts, so the fences
    widen by ``sqrt(median word count / word count)`` for texts shorter than the median.

    Peers are the distinct texts with the same language and source that pass the base rules. Their
    baseline is shrunk towards the language baseline, which is shrunk towards the corpus baseline.
    At each level the prior has a weight of ``prior_peers`` texts for the spreads and a tenth of
    that for the median, so a source's own statistics gain weight gradually as it grows.

    A null language or source forms its own group, empty texts fail the base rules, and long texts
    are not truncated. A value exactly on a fence is kept. Duplicate rows are each evaluated, but
    count once towards a baseline. Empty input produces empty output.
    """
    return _compute_quality_flags(docs, fence, prior_peers).drop("key")


def drop_low_quality(
    docs: DataFrame, fence: float = 18.0, prior_peers: float = 100
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`."""
    rejected_df = _compute_quality_flags(docs, fence, prior_peers).filter(
        ~F.col("kept")
    )
    return exclude_by_key(docs, document_key("lang", "source"), rejected_df)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts
    words covered by a repeated 5-gram, and ``n_echo_words`` counts words that equal the previous
    word.
    """

    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def build_metrics(words: Column, lines: Column) -> Column:
        adjacent_duplicates = F.filter(
            words, lambda word, index: word == F.get(words, index + 1)
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": count_chars(words),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": F.size(adjacent_duplicates),
            "n_non_letters": count_non_letters(text),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_SPACE}]")
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by short hash to find candidates, then verify by text."""

    def get_ngram(start: Column) -> list[Column]:
        # Inside a lambda, ``slice`` would copy the whole array on every call.
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(
            start.cast("long")
        )

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))
    candidates = _filter_duplicate_entries(
        F.transform(starts, pack_hash_and_start), lambda x: F.shiftright(x, _START_BITS)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda x: x["window"]
    )
    return let(F.sort_array(duplicates["start"]), _count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate ``key``, which must be their leading sort component."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, which must be in ascending order."""
    covered_lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)


def _compute_quality_flags(
    docs: DataFrame, fence: float, prior_peers: float
) -> DataFrame:
    if prior_peers <= 0:
        raise ValueError(f"The wider norms need some weight, got {prior_peers}.")
    counts_df = docs.select(
        document_key("lang", "source"),
        F.inline(F.array(compute_text_metrics(text_or_empty()))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics_df = stage_table(counts_df).frame.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "peers": F.struct("key.lang", "key.source"),
        }
    )
    baselines = stage_table(
        _compute_peer_baselines(metrics_df.filter(~F.col("base_failed")), prior_peers)
    )

    length_ratio = share(F.col("norms")["n_words"]["median"], F.col("n_words"))
    scaled_fence = fence * F.sqrt(F.greatest(length_ratio, F.lit(1.0)))
    outliers = F.array(
        *(
            F.when(_is_outlier(signal, scaled_fence), signal.name)
            for signal in QUALITY_SIGNALS
        )
    )
    return (
        metrics_df.join(baselines.lookup, "peers", "left")
        .withColumn("outliers", F.array_compact(outliers))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .select("key.doc_id", "*")
        .drop("peers", "norms")
    )


def _is_outlier(signal: QualitySignal, scaled_fence: Column) -> Column:
    baseline = F.col("norms")[signal.name]
    too_high = (
        signal.value - signal.noise
        > baseline["median"] + scaled_fence * baseline["above"]
    )
    too_low = (
        signal.value + signal.noise
        < baseline["median"] - scaled_fence * baseline["below"]
    )
    return too_high | too_low if signal.two_sided else too_high


def _compute_peer_baselines(metrics_df: DataFrame, prior_peers: float) -> DataFrame:
    """Return a ``norms`` map per ``peers`` group, with a baseline for each signal and ``n_words``.

    A baseline holds the ``median`` and the spreads ``below`` and ``above`` it.
    """
    signal_exprs = {"n_words": F.col("n_words").cast("double")} | {
        s.name: s.value for s in QUALITY_SIGNALS
    }
    deduplicated_df = (
        metrics_df.withColumns(signal_exprs)
        .select("peers", "key.text_hash", *signal_exprs)
        .distinct()
    )
    signals_df = deduplicated_df.unpivot("peers", list(signal_exprs), "signal", "value")
    sketches = stage_table(
        quantile_sketch.build_sketches(signals_df, ["peers", "signal"], "value")
    )
    sketches_df = sketches.frame.withColumn("language", F.struct("peers.lang"))
    fallback_spread = F.coalesce(
        *(F.when(F.col("signal") == s.name, s.flat_spread) for s in QUALITY_SIGNALS)
    )

    def compute_spread(quantile_col: str) -> Column:
        return F.coalesce(
            F.nullifzero(F.abs(F.col(quantile_col) - F.col("median"))), fallback_spread
        )

    def compute_baseline(output_col: str, *group_cols: str) -> DataFrame:
        quantiles_df = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge_sketches(sketches_df, group_cols),
            group_cols,
            _QUANTILE_LEVELS,
        )
        spreads = compute_spread("low").alias("below"), compute_spread("high").alias(
            "above"
        )
        return quantiles_df.select(
            *group_cols, F.struct("n", "median", *spreads).alias(output_col)
        )

    def shrink_to_prior(observed: Column, n: Column, prior: Column) -> Column:
        """Blend two baselines, averaging spreads geometrically to limit a small noisy source's effect."""
        spread_weight = n / (n + prior_peers)
        spreads = (
            (prior[side] * F.pow(observed[side] / prior[side], spread_weight)).alias(
                side
            )
            for side in ("below", "above")
        )
        median_weight = n / (n + _MEDIAN_PRIOR_RATIO * prior_peers)
        median = prior["median"] + median_weight * (
            observed["median"] - prior["median"]
        )
        return F.struct(median.alias("median"), *spreads)

    language_baselines_df = sketches.derived_lookup(
        compute_baseline("of_language", "language", "signal")
    )
    corpus_baselines_df = sketches.derived_lookup(
        compute_baseline("of_corpus", "signal")
    )
    # Weight the language baseline by its other sources only, to avoid double-counting a sole source.
    n_peers = F.col("of_peers.n")
    language_prior = shrink_to_prior(
        F.col("of_language"), F.col("of_language.n") - n_peers, F.col("of_corpus")
    )
    peer_baseline = shrink_to_prior(F.col("of_peers"), n_peers, language_prior)
    return (
        compute_baseline("of_peers", "peers", "language", "signal")
        .join(language_baselines_df, ["language", "signal"])
        .join(corpus_baselines_df, "signal")
        .groupBy("peers")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", peer_baseline))).alias(
                "norms"
            )
        )
    )
