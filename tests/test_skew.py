"""Data skew tests: a hot key with a third of all rows must not be processed by a single task."""

import pytest
from pyspark.sql import functions as F

from reelbasket.operators.numbering import number_rows, paginate, top_k_per_key
from reelbasket.plans.title_baskets import credited_names
from reelbasket.runtime.staging import stage
from tests.comparison import collect_sorted_rows

N_ROWS = 90_000


@pytest.fixture
def cluster(spark):
    """Return a session with size thresholds scaled down to the test data."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def credits(cluster):
    person_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 9_000)
    return (
        cluster.range(N_ROWS, numPartitions=16)
        .select("id", person_id)
        .toDF("tconst", "nconst")
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_to_large_staged_aggregate_splits_skewed_partitions(credits):
    counts = credits.groupBy("nconst").count()
    assert "skew=true" in get_executed_plan(
        credits.join(stage(counts).lookup, "nconst")
    )


def test_name_lookup_splits_skewed_partitions(cluster, credits):
    catalog = {
        "directs": credits,
        "title": cluster.range(N_ROWS).toDF("tconst"),
        "person": cluster.range(9_000).selectExpr(
            "id AS nconst", "string(id) AS primary_name"
        ),
    }
    name_counts = credited_names(catalog, "directs").groupBy("basket", "item").count()
    assert "skew=true" in get_executed_plan(name_counts)


def test_top_k_applies_partial_limit_before_shuffle(credits):
    plan = get_executed_plan(top_k_per_key(credits, ["nconst"], ["tconst"], 3))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_row_numbering_distributes_hot_key_across_tasks(credits):
    numbered_df = number_rows(credits, "tconst", "position", within=["nconst"])
    hot_rows = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .filter("nconst = 0")
        .collect()
    )
    assert sorted((row.tconst, row.position) for row in hot_rows) == [
        (3 * position, position) for position in range(N_ROWS // 3)
    ]
    assert len({row.task for row in hot_rows}) > 4


def test_pages_are_full_and_consecutive_across_tasks(credits):
    pages = paginate(credits, ["nconst"], "tconst", 7_000, "titles").filter(
        "nconst = 0"
    )
    titles = list(range(0, N_ROWS, 3))
    assert collect_sorted_rows(pages) == [
        (0, n + 1, titles[n * 7_000 : (n + 1) * 7_000]) for n in range(5)
    ]
