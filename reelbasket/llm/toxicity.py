"""Passage-level toxicity scoring for documents.

Averaging over a document would let a long, benign text mask a short abusive passage. Instead, each
token is assigned toxic-versus-clean log-odds, smoothed with a Dirichlet prior (Monroe, Colaresi and
Quinn, 2008), and a single scan finds all maximal-scoring passages. Longer texts contain
higher-scoring passages by chance, following an extreme-value distribution (Karlin and Altschul,
1990). This null distribution is fitted on clean texts and gives each passage a surprise score. The
surprise scores are then summed into the document's evidence score.

Scoring is a single pass with no shuffle. Training shuffles word counts, never document text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelbasket.llm.expressions import id_and_text, hash_to_uniform
from reelbasket.llm.passages import STEM_LENGTHS, STEM_MARKER, Lexicon, Tokens
from reelbasket.llm.shingles import shingle_hashes
from reelbasket.llm.workers import Batches, map_batches, split_text_batches
from reelbasket.runtime.staging import stage_table
from reelbasket.sources import files

_N_FOLDS = 5
_CLASSES = ("clean", "toxic")
# Smaller differences between the classes mostly reflect their mix of languages and topics.
_MIN_LOG_ODDS = 2.0
_SKETCH_SIZE = 16
_SKETCH_SHINGLE_WORDS = 3
_EVIDENCE_STEP = 0.05


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of passage scores in clean text.

    A text of n tokens is expected to have ``rate * n * exp(-decay * s)`` passages with score >= s.
    """

    rate: float
    decay: float

    def surprise(self, passage: Column) -> Column:
        """Return the negative log of the expected count of such passages in ``n_tokens`` tokens."""
        return self.decay * passage["log_odds"] - F.log(self.rate * F.col("n_tokens"))

    def evidence(self) -> Column:
        """Return the asinh-scaled sum of positive surprises, or the maximum if none is positive."""
        surprises = F.transform("passages", lambda passage: self.surprise(passage))
        total = F.aggregate(
            surprises, F.lit(0.0), lambda acc, x: acc + F.greatest(x, F.lit(0.0))
        )
        return F.asinh(F.when(total > 0, total).otherwise(F.array_max(surprises)))


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated, lexicon-based toxicity classifier.

    ``intercept`` and ``slope`` map evidence to log-odds. ``base_rate`` is the probability that a
    text with no passages is toxic.
    """

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float
    base_rate: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        params = json.loads(files.read_file(spark, path))
        return cls(
            Lexicon(**params.pop("lexicon")),
            NullDistribution(**params.pop("chance")),
            **params,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file so the lexicon can be inspected and reused on other corpora."""
        files.create_file(
            spark, path, json.dumps(asdict(self), ensure_ascii=False, indent=1)
        )

    def score(self, docs_df: DataFrame, max_p_value: float = 0.05) -> DataFrame:
        """Return ``doc_id``, toxicity probability ``score`` and ``passages`` for each row.

        Each passage has ``start`` and ``end`` offsets in code points, ``log_odds``, and a
        ``p_value`` of at most ``max_p_value``. Scores depend only on the text, so duplicate rows
        get the same score and null ids have no effect. Long texts are scanned in full, and two
        passages are merged only if the result scores higher than either. Null and empty texts get
        the base rate. Empty input returns an empty DataFrame.
        """

        def with_p_value(passage: Column) -> Column:
            return passage.withField(
                "p_value", -F.expm1(-F.exp(-self.chance.surprise(passage)))
            )

        scanned_df = _scan(
            docs_df.select(*id_and_text(), F.lit(0).alias("fold")), [self.lexicon]
        )
        probability = 1 / (
            1 + F.exp(-self.intercept - self.slope * self.chance.evidence())
        )
        passages = F.transform("passages", with_p_value)
        return scanned_df.select(
            "doc_id",
            F.greatest(probability, F.lit(self.base_rate)).alias("score"),
            F.filter(passages, lambda passage: passage["p_value"] <= max_p_value).alias(
                "passages"
            ),
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    prior_count: float = 1.0,
    max_examples: int = 2_000_000,
    min_novelty: float = 0.4,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    If there are more than ``max_examples`` labels, they are downsampled to about that many by id
    hash. The Dirichlet prior adds ``prior_count`` pseudo-documents per term, split between the
    classes in proportion to their word counts. Significantly toxic or clean terms get their own
    log-odds; all others get the background log-odds. Calibration uses out-of-fold lexicons.

    To remove exact and near duplicates, an example is kept only if roughly ``min_novelty`` or more
    of its shingles are new to its class; 0 disables deduplication. Null ids and labels are ignored,
    and conflicting labels resolve to toxic. With no training examples, every text scores 0.5.
    """
    examples_df = _sample_examples(docs_df, labels_df, max_examples)
    if min_novelty > 0:
        examples_df = _deduplicate_examples(examples_df, min_novelty)
    *fold_lexicons, lexicon = _learn_lexicons(examples_df, prior_count)
    scanned_df = stage_table(
        _scan(examples_df.select("toxic", "fold", "text"), fold_lexicons)
    ).frame
    null_dist = _fit_null_distribution(scanned_df.filter(~F.col("toxic")))

    evidence_bin = F.round(null_dist.evidence() / _EVIDENCE_STEP) * _EVIDENCE_STEP
    bin_counts = (
        scanned_df.groupBy(evidence_bin.alias("evidence"), "toxic").count().collect()
    )
    no_passage_counts = {
        row.toxic: row["count"] for row in bin_counts if row.evidence is None
    }
    base_rate = (no_passage_counts.get(True, 0) + 0.5) / (
        sum(no_passage_counts.values()) + 1
    )
    coefficients = _fit_logistic(
        sorted(row for row in bin_counts if row.evidence is not None)
    )
    return ToxicityModel(lexicon, null_dist, *coefficients, base_rate)


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents, adding the ``toxic`` label, a ``fold`` and a unique ``row`` id."""
    staged_labels = stage_table(
        labels_df.select("doc_id", (F.col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_df = staged_labels.frame.filter(
        hash_to_uniform("doc_id") * staged_labels.rows < max_examples
    )
    # Broadcast to avoid shuffling the text. The sample size bounds this broadcast and the next.
    labelled_df = docs_df.select(id_and_text()).join(F.broadcast(sample_df), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id"), _N_FOLDS).cast("int")
    examples_df = labelled_df.withColumns(
        {"fold": fold, "row": F.monotonically_increasing_id()}
    )
    return stage_table(examples_df).frame


def _deduplicate_examples(examples_df: DataFrame, min_novelty: float) -> DataFrame:
    """Drop near duplicates of earlier examples in the same class, using shingle sketches.

    Otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """
    schema = "doc_id long, row long, toxic boolean, sketch array<long>"
    sketches_df = map_batches(examples_df, _compute_shingle_sketches, schema)
    example_key = F.struct("doc_id", "row", F.size("sketch").alias("n_shingles"))
    novel_df = (
        sketches_df.select(
            "toxic", example_key.alias("holder"), F.explode("sketch").alias("shingle")
        )
        .groupBy("toxic", "shingle")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
        .filter(F.col("count") >= min_novelty * F.col("holder.n_shingles"))
    )
    return examples_df.join(
        F.broadcast(stage_table(novel_df.select("holder.row")).frame), "row"
    )


def _compute_shingle_sketches(batches: Batches) -> Batches:
    for batch in batches:
        texts = (text.as_py() for text in batch["text"].cast(pa.binary()))
        hashes = (
            shingle_hashes(text, _SKETCH_SHINGLE_WORDS).view(np.int64) for text in texts
        )
        sketches = pa.array(
            [np.unique(h)[:_SKETCH_SIZE] for h in hashes], pa.list_(pa.int64())
        )
        yield batch.select(["doc_id", "row", "toxic"]).append_column("sketch", sketches)


def _learn_lexicons(examples_df: DataFrame, prior_count: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon trained on all folds."""
    is_word = ~F.col("term").endswith(STEM_MARKER)
    count_cols = [f"{label}_{fold}" for label in _CLASSES for fold in range(_N_FOLDS)]
    counts = stage_table(
        _count_terms(examples_df, count_cols),
        n_tested=F.count_if(sum(map(F.col, count_cols)) > 2),
        **{
            name: F.zeroifnull(F.sum(F.when(is_word, F.col(name))))
            for name in count_cols
        },
    )
    # Correct for multiple testing, so that only about one term passes the threshold by chance.
    min_gain = math.log(counts.metrics["n_tested"] + 1)

    def get_counts(label: str, held_out: int | None) -> tuple[Column, int]:
        train_cols = [f"{label}_{fold}" for fold in range(_N_FOLDS) if fold != held_out]
        return sum(map(F.col, train_cols)), 1 + sum(
            counts.metrics[name] for name in train_cols
        )

    term_stats = [
        _compute_log_odds_and_gain(
            *get_counts("toxic", held_out), *get_counts("clean", held_out), prior_count
        )
        for held_out in [*range(_N_FOLDS), None]
    ]
    log_odds = [
        F.when((F.abs(odds) >= _MIN_LOG_ODDS) & (gain >= min_gain), odds)
        for odds, gain in term_stats
    ]
    toxic_count, n_toxic = get_counts("toxic", None)
    # Safe to collect: this is a subset of the terms from a bounded number of examples.
    terms = sorted(
        counts.frame.filter(F.isnotnull(F.coalesce(*log_odds)))
        .select(
            "term",
            F.array(*log_odds).alias("log_odds"),
            (toxic_count / n_toxic).alias("share"),
        )
        .collect()
    )
    background = _compute_background_log_odds(terms, 1 / n_toxic)
    return [
        Lexicon(
            {row.term: row.log_odds[i] for row in terms if row.log_odds[i]}, background
        )
        for i in range(len(term_stats))
    ]


def _count_terms(examples_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Compute each word's document frequency per class and fold, plus the totals for each stem."""
    words_df = map_batches(examples_df, _count_words, "word string, cell long, n long")
    stems = (
        F.when(
            F.length("word") >= length,
            F.concat(words_df.word.substr(1, length), F.lit(STEM_MARKER)),
        )
        for length in STEM_LENGTHS
    )
    cell_counts = (
        F.when(F.col("cell") == i, F.col("n")).otherwise(0)
        for i in range(len(count_cols))
    )
    return (
        words_df.withColumn("term", F.explode(F.array("word", *stems)))
        .filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(
            *(F.sum(count).alias(name) for count, name in zip(cell_counts, count_cols))
        )
    )


def _count_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        tokens = Tokens(batch["text"])
        cell_ids = (
            _N_FOLDS * batch["toxic"].cast(pa.int64()).to_numpy()
            + batch["fold"].to_numpy()
        )
        doc_indices = np.repeat(np.arange(batch.num_rows), np.diff(tokens.bounds))
        doc_words = pc.unique(pa.array(doc_indices << 32 | tokens.codes)).to_numpy()
        keys, counts = np.unique(
            cell_ids[doc_words >> 32] << 32 | doc_words & 0xFFFFFFFF, return_counts=True
        )
        words = tokens.words.take(keys & 0xFFFFFFFF)
        yield pa.record_batch({"word": words, "cell": keys >> 32, "n": counts})


def _compute_log_odds_and_gain(
    toxic_count: Column,
    n_toxic: int,
    clean_count: Column,
    n_clean: int,
    prior_count: float,
) -> tuple[Column, Column]:
    """Return smoothed log-odds and the log-likelihood gain of per-class over pooled term rates."""
    prior = prior_count / (n_toxic + n_clean)
    pooled_rate = (toxic_count + clean_count) / (n_toxic + n_clean)
    gains = (
        F.when(count > 0, count * F.log(count / total / pooled_rate)).otherwise(0.0)
        for count, total in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    return F.log(
        (toxic_count / n_toxic + prior) / (clean_count / n_clean + prior)
    ), sum(gains)


def _compute_background_log_odds(terms: Sequence[Row], min_share: float) -> float:
    """Estimate the log-odds of out-of-vocabulary tokens from lexicon coverage of toxic text."""
    shares = {row.term: row.share for row in terms if (row.log_odds[-1] or 0) > 0}
    coverage = sum(
        share
        for term, share in shares.items()
        if shares.keys().isdisjoint(
            {term[:n] + STEM_MARKER for n in STEM_LENGTHS} - {term}
        )
    )
    return math.log1p(-min(max(coverage, min_share), 0.5))


def _scan(texts_df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``passages``, using the lexicon for each ``fold``."""
    schema = (
        f"{texts_df.drop('text', 'fold').schema.toDDL()}, n_tokens long, "
        "passages array<struct<start: long, end: long, log_odds: double>>"
    )
    return map_batches(texts_df, partial(_find_passages, lexicons), schema)


def _find_passages(lexicons: Sequence[Lexicon], batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        for fold in pc.unique(batch["fold"]):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            tokens = Tokens(fold_batch["text"])
            yield (
                fold_batch.drop_columns(["text", "fold"])
                .append_column("n_tokens", pa.array(np.diff(tokens.bounds)))
                .append_column("passages", lexicons[fold.as_py()].passages(tokens))
            )


def _fit_null_distribution(clean_df: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the passage scores of clean texts.

    One pseudo-observation acts as a prior: in theory, true log-odds decay at rate 1.
    """
    excess = F.aggregate(
        "passages",
        F.lit(0.0),
        lambda acc, passage: acc + passage["log_odds"] - _MIN_LOG_ODDS,
    )
    # Cast to decimal so the result does not depend on summation order.
    sum_cols = (F.size("passages"), F.col("n_tokens"), excess.cast("decimal(24, 9)"))
    n_passages, n_tokens, total_excess = clean_df.agg(
        *(F.zeroifnull(F.sum(x)) for x in sum_cols)
    ).first()
    decay = (n_passages + 1) / (float(total_excess) + 1)
    return NullDistribution(
        (n_passages + 1) / (n_tokens + 1) * math.exp(decay * _MIN_LOG_ODDS), decay
    )


def _fit_logistic(bin_counts: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit intercept and slope to (evidence, label, count) rows with Platt's (1999) soft targets."""
    evidence, toxic, n = np.array(bin_counts, float).reshape(-1, 3).T
    n_toxic, n_clean = n @ toxic, n @ (1 - toxic)
    target = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack((np.ones_like(evidence), evidence))
    # Weak L2 regularization towards intercept 0 and slope 1 stabilizes the fit on small samples.
    prior, reg_param = np.array([0.0, 1.0]), 0.1

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = reg_param * ((weights - prior) ** 2).sum() / 2
        return n @ (np.logaddexp(0, log_odds) - target * log_odds) + penalty

    # Newton's method with a line search over successively halved step sizes.
    weights, improvement = prior, np.inf
    while improvement > 1e-9:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n * (predicted - target)) + reg_param * (
            weights - prior
        )
        hessian = features.T * (
            n * predicted * (1 - predicted)
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(30)), key=loss
        )
        weights, improvement = new_weights, loss(weights) - loss(new_weights)
    return float(weights[0]), float(weights[1])
