"""Streaming tests for crash recovery, batch replay and out-of-order input, using synthetic data."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from reelbasket.queries import genres_sql, streams_sql
from reelbasket.queries.documents_sql import VALIDATED_MESSAGES
from reelbasket.sources.collections import StoredCollection, open_collections, open_feed
from reelbasket.sources.dump import open_dump
from reelbasket.streaming.credits import CreditCleaningJob
from reelbasket.streaming.genre_rules import GenreRulesJob
from reelbasket.streaming.inbox import read_file_stream, replay_table
from reelbasket.streaming.intake import DocumentIntakeJob
from reelbasket.streaming.partnerships import PartnershipCountJob
from reelbasket.streaming.ratings import RatingUpsertJob
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.tables import frame, write_tables


def catch_up(job):
    job.start(
        read_file_stream(job.spark, f"{job.folder}/inbox", job.input_schema)
    ).awaitTermination()


def run_batch(job, batch_df):
    batch_df.write.mode("append").parquet(f"{job.folder}/inbox")
    catch_up(job)


def run_batch_and_collect(job, *rows):
    run_batch(job, frame(job.spark, rows, job.input_schema))
    return collect_sorted_rows(job.current())


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (DocumentIntakeJob, "doc_feed", streams_sql.DAILY_INTAKE_COUNTS),
        (RatingUpsertJob, "doc_feed", streams_sql.UPSERTED_RATINGS),
        (CreditCleaningJob, "title_principals", streams_sql.CLEANED_PRINCIPAL_CREDITS),
        (GenreRulesJob, "title_docs", genres_sql.DOCUMENT_GENRE_RULES),
        (PartnershipCountJob, "cat_credit", streams_sql.CODIRECTOR_PAIRS),
    ],
    ids=["intake", "ratings", "credits", "genre_rules", "partnerships"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, kind, table, sql
):
    static_inputs = {
        RatingUpsertJob: [StoredCollection.find(spark, awkward_dir, "ratings")],
        CreditCleaningJob: [open_dump(spark, awkward_dir)],
    }.get(kind, [])
    first_df, second_df = spark.read.parquet(
        f"{awkward_dir}/{table}.parquet"
    ).randomSplit([0.7, 0.3], 1)
    failing_job = kind(spark, str(tmp_path), *static_inputs)

    def store_and_crash(batch, batch_id):
        kind.store(failing_job, batch, batch_id)
        raise OSError("the application went away")

    monkeypatch.setattr(failing_job, "store", store_and_crash)
    with pytest.raises(StreamingQueryException, match="went away"):
        run_batch(failing_job, first_df)
    restarted_job = kind(spark, str(tmp_path), *static_inputs)
    run_batch(restarted_job, second_df)
    assert_matches_sql(restarted_job.current(), sql, awkward_dir)


def test_intake_routes_each_message_to_one_partition(spark, awkward_dir, tmp_path):
    job = DocumentIntakeJob(spark, str(tmp_path))
    replay_table(open_feed(spark, awkward_dir), job, n_deliveries=2)
    expected_sql = f"""
        SELECT feed_id, faults, if(is_valid, collection_name, 'quarantine') AS destination
        FROM ({VALIDATED_MESSAGES})
    """
    routed_df = job.messages.read().select("feed_id", "faults", "destination")
    assert_matches_sql(routed_df, expected_sql, awkward_dir)
    destinations = {
        path.name.partition("=")[2] for path in tmp_path.glob("messages/destination=*")
    }
    assert destinations == {"titles", "persons", "ratings", "quarantine"}


def test_credits_are_deduplicated_across_batches(spark, small_dump_dir, tmp_path):
    job = CreditCleaningJob(spark, str(tmp_path), open_dump(spark, small_dump_dir))
    acting_credits = [("acts_in", 1, 5)]
    assert (
        run_batch_and_collect(
            job, ("tt0000001", "nm0000005", "actress"), ("1", "5", "actor")
        )
        == acting_credits
    )
    assert (
        run_batch_and_collect(job, ("tt1", "nm5", "actor"), ("tt99", "nm5", "actor"))
        == acting_credits
    )
    all_credits = [*acting_credits, ("writes", 1, 5)]
    assert (
        run_batch_and_collect(job, ("1", "5", "actor"), ("1", "5", "writer"))
        == all_credits
    )
    assert (tmp_path / "credits" / "bridge=writes").is_dir()


def test_duplicate_credits_across_partitions_use_one_state_row(
    spark, small_dump_dir, tmp_path
):
    job = CreditCleaningJob(spark, str(tmp_path), open_dump(spark, small_dump_dir))
    duplicates_df = spark.range(8_000, numPartitions=8).selectExpr(
        "'tt1'", "'nm5'", "'actor'"
    )
    duplicates_df.toDF(*job.input_schema.names).write.parquet(
        input_dir := str(tmp_path / "inbox")
    )
    query = job.start(read_file_stream(spark, input_dir, job.input_schema))
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    assert collect_sorted_rows(job.current()) == [("acts_in", 1, 5)]


def test_running_stream_processes_backlog_in_bounded_batches(
    spark, small_dump_dir, tmp_path
):
    job = CreditCleaningJob(spark, str(tmp_path), open_dump(spark, small_dump_dir))
    input_dir = str(tmp_path / "inbox")
    for person in ("1", "2", "1"):
        batch_df = frame(spark, [("1", person, "actor")], job.input_schema)
        batch_df.write.mode("append").parquet(input_dir)
    query = job.start(
        read_file_stream(spark, input_dir, job.input_schema, max_batch_bytes=1),
        "0 seconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [progress.numInputRows for progress in query.recentProgress][:3] == [1, 1, 1]
    assert collect_sorted_rows(job.current()) == [("acts_in", 1, 1), ("acts_in", 1, 2)]


@pytest.mark.parametrize("fold_after", [1, 16])
def test_rating_upsert_publishes_each_batch_and_ignores_stale_updates(
    spark, tmp_path, fold_after
):
    def make_message(feed_id, day, votes):
        body = f'{{"_id":1,"averageRating":7,"numVotes":{votes}}}'
        return (
            feed_id,
            "ratings",
            day and datetime(2026, 1, day),
            datetime(2026, 2, 1),
            body,
        )

    data_dir = write_tables(
        tmp_path, {"cat_rating": [(1, Decimal(5), 1), (2, Decimal(6), 2)]}
    )
    job = RatingUpsertJob(
        spark, data_dir, StoredCollection.find(spark, data_dir, "ratings"), fold_after
    )
    unchanged_row = (2, 6.0, 2, None)
    assert run_batch_and_collect(job, make_message(-9, None, 10)) == [
        (1, 7.0, 10, -9),
        unchanged_row,
    ]
    assert run_batch_and_collect(
        job, make_message(1, 20, 30), make_message(2, 21, -1)
    ) == [(1, 7.0, 30, 1), unchanged_row]
    assert run_batch_and_collect(job, make_message(3, 10, 20)) == [
        (1, 7.0, 30, 1),
        unchanged_row,
    ]
    assert collect_sorted_rows(open_collections(spark, data_dir)["ratings"]) == [
        (1, 7.0, 30),
        (2, 6.0, 2),
    ]
    assert collect_sorted_rows(job.quarantine.read().select("feed_id", "faults")) == [
        (2, ["numVotes"])
    ]


def test_rules_are_published_and_retracted_per_batch(spark, tmp_path):
    job = GenreRulesJob(spark, str(tmp_path))
    assert collect_sorted_rows(job.current()) == []
    rules = run_batch_and_collect(job, (1, ["War", "Drama"]))
    assert [rule[:2] for rule in rules] == [(["Drama"], ["War"]), (["War"], ["Drama"])]
    rules = run_batch_and_collect(job, (2, ["Drama"]), (3, ["Drama"]), (4, None))
    assert rules == [(["War"], ["Drama"], 1 / 3, 1.0, 1.0)]


def test_title_crossing_crew_size_threshold_is_counted_once(spark, tmp_path):
    def make_credits(title, *people):
        return [(title, person, "directs") for person in people]

    job = PartnershipCountJob(spark, str(tmp_path), crowd_size=2)
    assert run_batch_and_collect(
        job, *make_credits(1, 1, 2), *make_credits(2, 1, 2), *make_credits(3, 3)
    ) == [(1, 2, 2)]
    assert run_batch_and_collect(job, *make_credits(1, 2, 3), *make_credits(3, 1)) == [
        (1, 2, 2),
        (1, 3, 2),
    ]


def test_restarted_stream_keeps_original_crew_size_threshold(spark, tmp_path):
    credits = [(1, person, "directs") for person in (1, 2, 3)]
    assert (
        run_batch_and_collect(
            PartnershipCountJob(spark, str(tmp_path), crowd_size=64), *credits
        )
        == []
    )
    assert (
        collect_sorted_rows(
            PartnershipCountJob(spark, str(tmp_path), crowd_size=2).current()
        )
        == []
    )
    with pytest.raises(ValueError, match="directs, not writes"):
        PartnershipCountJob(spark, str(tmp_path), bridge="writes")


def test_staged_batch_files_are_cleaned_up(spark, tmp_path, monkeypatch):
    job = GenreRulesJob(spark, str(tmp_path))
    staged_files = []
    monkeypatch.setattr(
        job, "store", lambda batch, _: staged_files.extend(batch.frame.inputFiles())
    )
    run_batch_and_collect(job, (1, ["War"]))
    assert staged_files and not any(
        Path(urlparse(uri).path).exists() for uri in staged_files
    )
