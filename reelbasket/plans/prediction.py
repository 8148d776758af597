"""Predict a title's rating and genre from its other catalogue attributes.

Both models store per-person statistics in a table and apply them with a join, so neither has a
parameter vector that grows with the number of people. Every fifth title id is held out for
testing, and its rating and genre labels never leak into the model that predicts them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbasket.model.catalog import BRIDGE_TABLES
from reelbasket.operators.frames import union_all
from reelbasket.operators.merge import first_per_key
from reelbasket.operators.partitioning import KeyLayout, partition_by_key
from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.tables import Tables

_HELD_OUT_EVERY = 5
_LOWEST_RATING, _HIGHEST_RATING = 0.0, 10.0

# Target encoding smooths each feature value with this many pseudo-observations at the mean rating.
_PRIOR_TITLES = 3
_RIDGE_PENALTY = 0.01
_FEATURE_KINDS = (*BRIDGE_TABLES, "genre", "type", "decade", "length")

# A voter (person or title type) votes for genres found in at least 1/N of its training titles.
_MIN_VOTE_SHARE_DENOMINATOR = 4
# Use integer vote weights so that sums do not depend on row order.
_PERSON_VOTE, _TYPE_VOTE = 1_000_000, 250_000


def predict_ratings(catalog: Tables) -> DataFrame:
    """Predict every title's rating and report test RMSE against a training-mean baseline.

    Each feature (a person in a role, genre, type, decade and length) is target-encoded as the mean
    rating deviation of its training titles. A ridge regression then weights the feature kinds.
    """
    rating = F.col("average_rating")
    is_train, is_test = (F.col("data_split") == split for split in ("train", "test"))
    titles = stage(
        catalog["title"]
        .join(catalog["rating"], "tconst", "left")
        .select(
            "tconst", _data_split(rating.isNotNull(), "unrated"), rating.cast("double")
        ),
        train_mean=F.avg(F.when(is_train, rating)),
    )
    train_mean = titles.metrics["train_mean"]
    if train_mean is None:
        midpoint = F.lit((_LOWEST_RATING + _HIGHEST_RATING) / 2)
        return titles.frame.withColumn("predicted_rating", midpoint)

    train = titles.frame.filter(is_train).select(
        "tconst", (rating - train_mean).alias("deviation")
    )
    encoded = _target_encode_features(_extract_features(catalog), stage(train))
    feature_cols = encoded.columns[1:]
    dataset = stage(
        titles.frame.join(encoded, "tconst", "left").fillna(0.0, feature_cols)
    ).frame
    score = _fit_linear(dataset.filter(is_train), feature_cols, "average_rating")
    prediction = F.least(
        F.greatest(score, F.lit(_LOWEST_RATING)), F.lit(_HIGHEST_RATING)
    )
    scored = dataset.select(*titles.frame.columns, prediction.alias("predicted_rating"))

    def compute_rmse(predicted: Column) -> Column:
        return F.sqrt(F.avg(F.pow(predicted - rating, 2)))

    test_metrics = scored.filter(is_test).agg(
        F.count("*").alias("n_test"),
        compute_rmse(F.col("predicted_rating")).alias("test_rmse"),
        compute_rmse(F.lit(train_mean)).alias("baseline_rmse"),
    )
    report("predict_ratings", test_metrics.first().asDict())
    return scored


def _data_split(is_labelled: Column, unlabelled_split: str) -> Column:
    is_held_out = F.col("tconst") % _HELD_OUT_EVERY == 0
    split = (
        F.when(~is_labelled, unlabelled_split)
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return split.alias("data_split")


def _extract_features(catalog: Tables) -> DataFrame:
    """Return title features in long format: ``tconst``, ``kind`` and a numeric ``trait`` value."""
    title_features = catalog["title"].select(
        "tconst",
        F.xxhash64("title_type").alias("type"),
        F.floor(F.col("start_year") / 10).alias("decade"),
        F.floor(F.log2("runtime_minutes")).alias("length"),
    )
    feature_dfs = (
        title_features.unpivot(
            "tconst", ["type", "decade", "length"], "kind", "trait"
        ).dropna(),
        catalog["has_genre"].select("tconst", F.lit("genre"), F.xxhash64("genre_name")),
        catalog["credit"].select("tconst", "bridge", "nconst"),
    )
    return union_all(df.toDF("tconst", "kind", "trait") for df in feature_dfs)


def _target_encode_features(features: DataFrame, train: StagedFrame) -> DataFrame:
    """Return the sum and weighted mean of the target encodings per title and feature kind.

    Training titles use leave-one-out encoding to prevent target leakage. Otherwise the regression
    would overfit to people who appear in only that title.
    """
    deviation = F.col("deviation")
    title_layout = KeyLayout.of(features, "tconst")
    feature_layout = title_layout.on("kind", "trait")
    with_target = title_layout.look_up(features, train, "left")
    feature_stats = stage(
        with_target.filter(deviation.isNotNull())
        .groupBy("kind", "trait")
        .agg(F.count("*").alias("n_seen"), F.sum(deviation).alias("total"))
    )
    n_others = F.col("n_seen") - deviation.isNotNull().cast("int")
    effects = feature_layout.look_up(with_target, feature_stats).select(
        "tconst",
        "kind",
        ((F.col("total") - F.zeroifnull(deviation)) / (n_others + _PRIOR_TITLES)).alias(
            "effect"
        ),
        (n_others / (n_others + _PRIOR_TITLES)).alias("certainty"),
    )
    agg_exprs = []
    for kind in _FEATURE_KINDS:
        effect, weight = (
            F.sum(F.when(F.col("kind") == kind, F.col(name)))
            for name in ("effect", "certainty")
        )
        agg_exprs += [
            effect.alias(f"{kind}_sum"),
            (effect / (weight + 1)).alias(f"{kind}_mean"),
        ]
    return title_layout.deal(effects).groupBy("tconst").agg(*agg_exprs)


def _fit_linear(train: DataFrame, feature_cols: list[str], label: str) -> Column:
    """Fit a ridge regression in one pass and return it as a column expression."""
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train
    )
    model = LinearRegression(
        labelCol=label, regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(vectors)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def predict_genres(catalog: Tables) -> DataFrame:
    """Predict every title's genre and report test hit rate against a most-frequent-genre baseline.

    A title's people and, with a lower weight, its type vote for the genres of their training titles
    in proportion to frequency. Titles with no votes fall back to the most frequent training genre.
    """
    genres = catalog["has_genre"].select("tconst", "genre_name")
    per_title = partition_by_key(genres, genres.count(), "tconst").groupBy("tconst")
    labelled = per_title.agg(F.collect_set("genre_name").alias("genres"))
    titles = stage(
        catalog["title"]
        .join(labelled, "tconst", "left")
        .select(
            "tconst", _data_split(F.col("genres").isNotNull(), "unlabelled"), "genres"
        )
    )
    train = titles.frame.filter(F.col("data_split") == "train").select(
        "tconst", "genres"
    )
    genres_by_frequency = (
        train.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .count()
        .orderBy(F.desc("count"), "genre")
    )
    voters = _genre_voters(catalog)
    title_layout = KeyLayout.of(voters, "tconst")
    vote_weights, most_frequent = run_in_parallel(
        train.sparkSession,
        lambda: stage(_compute_genre_votes(title_layout.look_up(voters, stage(train)))),
        genres_by_frequency.first,
    )
    fallback = F.lit(most_frequent and most_frequent.genre).cast("string")
    votes = title_layout.on("voter", "full_vote").look_up(voters, vote_weights)
    scores = (
        title_layout.deal(votes)
        .groupBy("tconst", "genre")
        .agg(F.sum("vote").alias("score"))
    )
    top_genres = first_per_key(scores, ["tconst"], [F.desc("score"), F.asc("genre")])

    def compute_hit_rate(prediction: Column) -> Column:
        hit = F.array_contains("genres", prediction).cast("int")
        return F.avg(F.when(F.col("data_split") == "test", hit))

    predicted = stage(
        titles.frame.join(top_genres, "tconst", "left").select(
            *titles.frame.columns,
            F.coalesce("genre", fallback).alias("predicted_genre"),
        ),
        n_test=F.count_if(F.col("data_split") == "test"),
        test_hits=compute_hit_rate(F.col("predicted_genre")),
        baseline_hits=compute_hit_rate(fallback),
    )
    report("predict_genres", predicted.metrics)
    return predicted.frame.drop("genres")


def _genre_voters(catalog: Tables) -> DataFrame:
    """Return ``tconst``, a numeric ``voter`` id and the voter kind's weight as ``full_vote``."""
    voter_dfs = (
        catalog["credit"].select("tconst", "nconst", F.lit(_PERSON_VOTE)),
        catalog["title"].select("tconst", F.xxhash64("title_type"), F.lit(_TYPE_VOTE)),
    )
    return union_all(df.toDF("tconst", "voter", "full_vote") for df in voter_dfs)


def _compute_genre_votes(voter_genres: DataFrame) -> DataFrame:
    """Compute each voter's ``vote`` per qualifying genre from its training titles' ``genres``."""
    voter_keys = ["voter", "full_vote"]
    # Each title has exactly one genre at position 0, so counting those rows gives the title count.
    counts = (
        voter_genres.select(
            *voter_keys, F.posexplode("genres").alias("position", "genre")
        )
        .groupBy(*voter_keys, "genre")
        .agg(
            F.count("*").alias("n_with"),
            F.count_if(F.col("position") == 0).alias("n_led"),
        )
        .withColumn("n_titles", F.sum("n_led").over(Window.partitionBy(*voter_keys)))
    )
    n_with_genre = F.col("n_with")
    n_titles = F.col("n_titles")
    vote = F.floor(F.col("full_vote") * (n_with_genre / (n_titles + 1)))
    return counts.filter(n_with_genre * _MIN_VOTE_SHARE_DENOMINATOR >= n_titles).select(
        *voter_keys, "genre", vote.alias("vote")
    )
