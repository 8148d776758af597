"""Tests for the shared checkpoint directory, staging, parallel execution and releases."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.staging import reclaiming_staged_tables, stage, stage_table
from reelbasket.runtime.workspace import (
    CHECKPOINT_SETTING,
    new_scratch_dir,
    ensure_checkpoint_dir,
)
from reelbasket.sources import files
from reelbasket.sources.releases import PublishedOutput, new_release
from tests.tables import get_file_mtimes


@pytest.mark.parametrize("store", [stage, stage_table])
def test_staging_writes_to_configured_checkpoint_dir(spark, store):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    mtimes_before = get_file_mtimes(checkpoint_dir)
    staged = store(spark.range(10), total=F.sum("id"))
    assert (staged.rows, staged.metrics, staged.frame.count()) == (
        10,
        {"total": 45},
        10,
    )
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert Path(new_scratch_dir(spark, "job")).parent == Path(checkpoint_dir)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_requires_measured_size_below_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    small_df = session.range(10)
    assert stage(small_df).is_small
    assert not stage(session.range(1_000)).is_small
    assert not stage(
        small_df.select(F.array(F.repeat(F.lit("x"), 500)).alias("texts"))
    ).is_small
    for nested_expr in (
        "struct(id, text)",
        "map(id, struct(text))",
        "array(array(binary(text)))",
    ):
        for length in (1, 500):
            text_df = small_df.withColumn("text", F.repeat(F.lit("x"), length))
            assert stage(text_df.selectExpr(f"{nested_expr} AS nested")).is_small == (
                length == 1
            )


def test_threads_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_in_parallel(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]


def test_failure_cleans_up_tables_staged_in_scope_and_worker_threads(spark):
    outer_table = stage_table(spark.range(3))
    with pytest.raises(OSError), reclaiming_staged_tables(spark):
        inner_table = stage_table(spark.range(4))
        (thread_table,) = run_in_parallel(spark, lambda: stage_table(spark.range(5)))
        staged_paths = [
            staged.frame.inputFiles()[0] for staged in (inner_table, thread_table)
        ]
        raise OSError("the storage went away")
    assert not any(files.exists(spark, path) for path in staged_paths)
    assert outer_table.frame.count() == 3


def test_readers_see_latest_complete_release_of_each_output(spark, tmp_path):
    def publish(*outputs, fail=False):
        with new_release(spark, str(tmp_path), "job") as release:
            for name in outputs:
                files.create_file(spark, release.path(name))
            release.report["outputs"] = list(outputs)
            if fail:
                raise OSError("the storage went away")
        return release

    first = publish("title", "person")
    second = publish("title")
    with pytest.raises(OSError):
        publish("title", "person", "rating", fail=True)

    published = PublishedOutput(spark, str(tmp_path))
    assert published.current() == second
    assert published.find("title") == second.path("title")
    assert published.find("person") == first.path("person")
    assert PublishedOutput(spark, first.folder).find("title") == first.path("title")
    assert published.find("rating") is None
