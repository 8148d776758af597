"""Tests that distinct keys and per-title rows are shuffled instead of individual credits."""

from reelbasket.operators.baskets import collect_baskets, distinct_memberships
from reelbasket.operators.foreign_keys import key_set, missing_keys
from reelbasket.plans.title_baskets import listed_names
from tests.comparison import collect_sorted_rows
from tests.plans import measured_work


def test_missing_keys_deduplicates_before_shuffle(spark):
    child_df = spark.range(40_000, numPartitions=2).selectExpr("id % 200 AS nconst")
    parent_keys = key_set(spark.range(199).toDF("nconst"), "nconst").frame.hint("merge")
    with measured_work(spark) as metrics:
        assert collect_sorted_rows(missing_keys(child_df, parent_keys, "nconst")) == [
            (199,)
        ]
    assert metrics.rows_shuffled < 1_000


def test_collecting_baskets_shuffles_one_row_per_document(shuffling_spark):
    collections = {
        "titles": shuffling_spark.range(1_000).selectExpr(
            "id tconst", "sequence(0L, 9L) actors"
        ),
        "persons": shuffling_spark.range(10).selectExpr(
            "id nconst", "string(id) primary_name"
        ),
    }
    memberships = distinct_memberships(listed_names(collections, "actors")).frame
    with measured_work(shuffling_spark) as metrics:
        baskets = collect_baskets(memberships).collect()
    assert [row["items"] for row in baskets] == [list("0123456789")] * 1_000
    assert metrics.rows_shuffled == 1_000
