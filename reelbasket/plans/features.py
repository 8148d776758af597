"""Encode each title's names as a sparse vector, using a vocabulary shared across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbasket.operators.baskets import distinct_memberships
from reelbasket.operators.encoding import UnseenItemPolicy, Vocabulary
from reelbasket.sources.releases import PublishedOutput, new_release

VOCABULARY = "vocabulary"
VECTORS = "vectors"

_NAME = "primary_name"


def publish_vocabulary(
    spark: SparkSession, names: DataFrame, output_dir: str
) -> Vocabulary:
    """Index and publish the names in ``item``, preserving existing indices in ``output_dir``."""
    existing = _published_vocabulary(spark, output_dir)
    vocabulary = existing.extended(names) if existing else Vocabulary.fit(names)
    with new_release(spark, output_dir, "publish_vocabulary") as release:
        vocabulary.save(release.path(VOCABULARY), _NAME)
        n_added = vocabulary.size - (existing.size if existing else 0)
        release.report.update(n_names=vocabulary.size, n_added=n_added)
    return vocabulary


def publish_vectors(
    spark: SparkSession,
    names: DataFrame,
    vocabulary_dir: str,
    output_dir: str,
    unseen_policy: UnseenItemPolicy = UnseenItemPolicy.SKIP,
) -> DataFrame:
    """Publish and return ``tconst``, ``features`` and ``n_unseen`` for each title with a name."""
    vocabulary = _published_vocabulary(spark, vocabulary_dir)
    if vocabulary is None:
        raise FileNotFoundError(f"{vocabulary_dir} holds no vocabulary.")
    vectors = vocabulary.vectors(distinct_memberships(names).frame, unseen_policy)
    metrics = Observation()
    observed = vectors.withColumnRenamed("basket", "tconst").observe(
        metrics,
        F.count("*").alias("n_titles"),
        F.zeroifnull(F.sum("n_unseen")).alias("n_unseen"),
    )
    with new_release(spark, output_dir, "publish_vectors") as release:
        observed.write.parquet(release.path(VECTORS))
        release.report.update(
            metrics.get, n_names=vocabulary.size, vocabulary=vocabulary_dir
        )
    return spark.read.schema(observed.schema).parquet(release.path(VECTORS))


def _published_vocabulary(spark: SparkSession, folder: str) -> Vocabulary | None:
    path = PublishedOutput(spark, folder).find(VOCABULARY)
    return Vocabulary.load(spark, path, _NAME) if path else None
