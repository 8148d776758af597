"""Test clustering against centroids and distances recomputed with NumPy."""

import numpy as np
import pytest

from reelbasket.model.catalog import GENRES
from reelbasket.operators.clustering import cluster_baskets
from reelbasket.plans.title_baskets import genre_baskets
from reelbasket.queries.genres import cluster_titles_by_genre
from reelbasket.sources.catalog import open_catalog
from tests.comparison import data_dir, collect_sorted_rows
from tests.tables import frame


@pytest.mark.parametrize("awkward", [False, True])
def test_clusters_are_compact_converged_and_deterministic(
    spark, shuffling_spark, awkward_dir, reports, awkward
):
    input_dir = awkward_dir if awkward else data_dir("sf0.01")
    baskets = genre_baskets(open_catalog(shuffling_spark, input_dir))
    ids, genres = zip(*collect_sorted_rows(baskets))
    vocabulary = sorted(set().union(*genres))
    vectors = np.array(
        [[genre in basket for genre in vocabulary] for basket in genres], float
    )

    clustered_ids, labels, distances = zip(
        *collect_sorted_rows(cluster_titles_by_genre(spark, input_dir))
    )
    assert clustered_ids == ids and set(labels) == set(range(8))
    centroids = np.array(
        [vectors[np.equal(labels, cluster)].mean(axis=0) for cluster in range(8)]
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, squared_distances[range(len(ids)), labels], atol=1e-9
    )
    np.testing.assert_allclose(distances, squared_distances.min(axis=1), atol=1e-6)
    assert sum(distances) <= 0.65 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    (report,) = reports("genre_profiles")
    stored = {
        (r.cluster_id, r.item): r.mean
        for r in spark.read.parquet(report["path"]).collect()
    }
    for cluster, profile in enumerate(report["clusters"]):
        assert profile["size"] == labels.count(cluster)
        means = {
            genre: mean for (label, genre), mean in stored.items() if label == cluster
        }
        np.testing.assert_allclose(
            [means.get(genre, 0) for genre in vocabulary], centroids[cluster]
        )
        assert profile["mean"] == {
            genre: means[genre] for genre in means if genre in GENRES
        }

    rerun_df = cluster_baskets(baskets.repartition(7), 8).assignments
    assert tuple(label for _, label, _ in collect_sorted_rows(rerun_df)) == labels


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 8])
def test_up_to_k_distinct_baskets_get_separate_clusters(spark, n_distinct):
    rows = [(basket, [str(basket % n_distinct)]) for basket in range(3 * n_distinct)]
    baskets = frame(spark, rows, "basket long, items array<string>")
    assignments = cluster_baskets(baskets, 8).assignments
    assert collect_sorted_rows(
        assignments.groupBy("cluster_id", "distance").count()
    ) == [(cluster, 0.0, 3) for cluster in range(n_distinct)]


def test_clustering_supports_large_vocabulary(spark):
    rows = [(n, [f"{n % 2}-{item:05d}" for item in range(55_000)]) for n in range(4)]
    baskets = frame(spark, rows, "basket long, items array<string>")
    _, clusters, distances = zip(
        *collect_sorted_rows(cluster_baskets(baskets, 2).assignments)
    )
    assert clusters in ((0, 1, 0, 1), (1, 0, 1, 0)) and not any(distances)
