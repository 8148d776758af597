"""Streaming job that upserts rating documents into the ratings collection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reelbasket.model.documents import FEED, RATINGS
from reelbasket.operators.merge import first_per_key
from reelbasket.operators.validation import parse_documents, validate_messages
from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.staging import StagedFrame
from reelbasket.sources.batch_log import BatchLog
from reelbasket.sources.collections import (
    VERSION_SCHEMA,
    StoredCollection,
    newest_first,
)
from reelbasket.sources.releases import PublishedOutput, new_release
from reelbasket.streaming.job import StreamJob

_JOB_NAME = "rating_upserts"


class RatingUpsertJob(StreamJob):
    """Upsert each batch's latest valid ratings into a collection seeded from ``initial``.

    After every batch, the job's directory can be read like any other collections directory.
    Rewriting a large collection for a small batch is expensive, so each batch is published as a
    change set. Change sets are compacted into a new snapshot once ``fold_after`` have accumulated,
    and at the end of :meth:`catch_up`. The latest version wins regardless of arrival order, so
    batch retries are idempotent.
    """

    input_schema = FEED.schema

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: StoredCollection,
        fold_after: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self._fold_after = fold_after
        if (
            PublishedOutput(spark, folder).find(RATINGS.name, f"{RATINGS.name}.json")
            is None
        ):
            with new_release(spark, folder, _JOB_NAME) as release:
                initial.publish(spark, release)
        quarantine_schema = FEED.schema.add("faults", ArrayType(StringType()))
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", quarantine_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.filter(F.col("collection_name") == RATINGS.name)
        return validate_messages(messages_df, {RATINGS.name: RATINGS})

    def store(self, batch: StagedFrame, batch_id: int) -> None:
        latest_df = first_per_key(
            batch.frame.filter("is_valid"), ["document_id"], newest_first()
        )
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.append(
                batch_id, batch.frame.filter(~F.col("is_valid"))
            ),
            lambda: self._merge(
                parse_documents(latest_df, RATINGS, *VERSION_SCHEMA.names), batch_id
            ),
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        if (collection := self._stored()).changes:
            with new_release(self.spark, self.folder, _JOB_NAME) as release:
                collection.publish(self.spark, release, fold=True)

    def current(self) -> DataFrame:
        """Return every rating with the ``feed_id`` of its last update (null if never updated)."""
        return self._stored().read(self.spark).select(*RATINGS.columns, "feed_id")

    def _stored(self) -> StoredCollection:
        return replace(
            StoredCollection.find(self.spark, self.folder, RATINGS.name), versioned=True
        )

    def _merge(self, changes_df: DataFrame, batch_id: int) -> None:
        with new_release(self.spark, self.folder, _JOB_NAME) as release:
            merged = self._stored().with_changes(release, changes_df)
            merged.publish(
                self.spark, release, fold=len(merged.changes) >= self._fold_after
            )
            release.report["batch"] = batch_id
