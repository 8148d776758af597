"""Tests that log lookup cost stays roughly constant as the history grows."""

from pyspark.sql.types import StructType

from reelbasket.sources import files
from reelbasket.sources.batch_log import SortedLog
from reelbasket.sources.journal import Journal
from tests.comparison import collect_sorted_rows
from tests.plans import measured_work


def test_latest_entry_is_found_in_few_lookups(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path))
    for number in range(10):
        assert len(journal) == number
        journal.append({"number": number})
    for number in range(10, 5_000):
        (tmp_path / f"{number:08d}.json").write_text(f'{{"number": {number}}}')
    exists, lookups = files.exists, []
    monkeypatch.setattr(
        files, "exists", lambda *args: lookups.append(args) or exists(*args)
    )
    assert journal.latest() == {"number": 4_999}
    assert len(lookups) < 30


def test_segments_are_compacted_and_batch_replay_is_idempotent(spark, tmp_path):
    log = SortedLog(spark, str(tmp_path), StructType.fromDDL("id long"))
    for batch_id in [*range(9), 8]:
        log.append(batch_id, spark.range(10 * batch_id, 10 * batch_id + 10))
    assert collect_sorted_rows(log.read()) == [(number,) for number in range(90)]
    assert log.read(through=6).count() == 70
    assert len({uri.rpartition("/")[0] for uri in log.read().inputFiles()}) <= 3


def test_late_arriving_key_does_not_trigger_full_scan(spark, tmp_path):
    log = SortedLog(spark, str(tmp_path), StructType.fromDDL("id long"))
    log.append(0, spark.range(1_000_000))
    batch_df = spark.range(999_990, 1_000_100).union(spark.range(5, 6))
    with measured_work(spark) as metrics:
        actual = collect_sorted_rows(log.near(batch_df))
    assert actual == [(5,), *((number,) for number in range(999_990, 1_000_000))]
    assert metrics.rows_read < 50_000
