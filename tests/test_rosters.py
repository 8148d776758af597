"""Tests for streaming partnership counts with per-title state. All credits are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelbasket.sources.journal import Journal
from reelbasket.streaming.inbox import read_file_stream
from reelbasket.streaming.partnerships import PartnershipCountJob
from tests.comparison import collect_sorted_rows
from tests.plans import get_job_group_metrics
from tests.tables import frame


def run_batch(job, credits):
    """Run one micro-batch and return its Spark job metrics."""
    input_dir = f"{job.folder}/inbox"
    batch_df = credits.toDF("tconst", "nconst").withColumn("bridge", F.lit("directs"))
    batch_df.write.mode("append").parquet(input_dir)
    query = job.start(read_file_stream(job.spark, input_dir, job.input_schema))
    query.awaitTermination()
    return get_job_group_metrics(job.spark, str(query.runId))


def pairs_by_brute_force(credits, min_titles):
    crews = defaultdict(set)
    for title, person in credits:
        if title is not None and person is not None:
            crews[title].add(person)
    pair_counts = Counter(
        pair for crew in crews.values() for pair in combinations(sorted(crew), 2)
    )
    return sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_titles
    )


def test_counts_match_brute_force_after_each_batch(spark, tmp_path):
    rng, all_credits = random.Random(5), []
    # Consecutive IDs this large collide if cast to double.
    titles = [None, -1, *range(2**62, 2**62 + 30)]
    people = [None, -1, *range(2**62, 2**62 + 12)]
    for _ in range(3):
        credits = [(rng.choice(titles), rng.choice(people)) for _ in range(60)]
        credits += all_credits[:10] + credits[:10]
        all_credits += credits
        job = PartnershipCountJob(spark, str(tmp_path), crowd_size=4)
        run_batch(job, frame(spark, credits, "tconst long, nconst long"))
        assert collect_sorted_rows(job.current()) == pairs_by_brute_force(
            all_credits, 2
        )
    all_pairs_job = PartnershipCountJob(spark, str(tmp_path), min_titles=1)
    assert collect_sorted_rows(all_pairs_job.current()) == pairs_by_brute_force(
        all_credits, 1
    )


def test_batch_cost_with_sparse_keys_is_independent_of_state_size(spark, tmp_path):
    def make_sparse_batch(first_title):
        titles = spark.range(first_title, 10_000, 50, numPartitions=1)
        return titles.selectExpr("id", "explode(array(1L, 2L))")

    job = PartnershipCountJob(spark, str(tmp_path))
    first_metrics = run_batch(job, make_sparse_batch(0))
    run_batch(
        job, spark.range(10_000).filter("id % 50 > 1").selectExpr("id", "id + 10")
    )
    last_metrics = run_batch(job, make_sparse_batch(1))
    assert 400 <= last_metrics.rows_read == first_metrics.rows_read
    assert last_metrics.rows_shuffled == pytest.approx(
        first_metrics.rows_shuffled, abs=10
    )
    assert collect_sorted_rows(job.current()) == [(1, 2, 400)]


def test_hot_title_has_bounded_shuffle_and_state_size(spark, tmp_path):
    job = PartnershipCountJob(spark, str(tmp_path))
    metrics = run_batch(
        job, spark.range(100_000, numPartitions=4).selectExpr("1L", "id")
    )
    assert 0 < metrics.rows_shuffled < 1_000
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    ((state_value,),) = collect_sorted_rows(state_df.select("value"))
    assert sum(map(len, state_value)) < 5_000
    run_batch(job, frame(spark, [(2, 70_000), (2, 99_999)], "tconst long, nconst long"))
    assert collect_sorted_rows(job.current()) == [(70_000, 99_999, 2)]


def test_rejects_directory_without_per_title_state(spark, tmp_path):
    Journal(spark, f"{tmp_path}/_settings").append(
        {"bridge": "directs", "crowd_size": 64}
    )
    with pytest.raises(ValueError, match="new folder"):
        PartnershipCountJob(spark, str(tmp_path))
