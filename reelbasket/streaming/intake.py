"""Streaming job that deduplicates, validates and routes incoming documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from reelbasket.model.documents import COLLECTIONS, FEED
from reelbasket.operators.validation import validate_messages
from reelbasket.plans.feeds import target_collection
from reelbasket.runtime.parallel import run_in_parallel
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.batch_log import BatchLog, SortedLog
from reelbasket.streaming.job import StreamJob

QUARANTINE = "quarantine"

_LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
_DAILY_KEY_COLUMNS = ("collection_name", "change_day")
_COUNT_COLUMNS = ("n_valid", "n_invalid", "n_late")
_COUNT_SCHEMA = (
    "collection_name string, change_day date, n_valid long, n_invalid long, n_late long"
)


class DocumentIntakeJob(StreamJob):
    """Route feed messages to their collection's partition or to quarantine, and keep daily counts.

    There is no watermark, so late messages are never dropped and duplicates are detected however
    late they arrive. Seen ids are stored in a sorted log, and each batch reads only the pages near
    its own ids. Duplicates within a batch are combined before the shuffle.
    """

    input_schema = FEED.schema

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        routed_schema = FEED.schema.add("faults", ArrayType(StringType())).add(
            "destination", StringType()
        )
        self.messages = BatchLog(
            spark, f"{folder}/messages", routed_schema, ("destination",)
        )
        self._counts = BatchLog(
            spark, f"{folder}/daily_counts", StructType.fromDDL(_COUNT_SCHEMA)
        )
        self._seen = SortedLog(
            spark, f"{folder}/seen", StructType([FEED.schema["feed_id"]])
        )

    def store(self, batch: StagedFrame, batch_id: int) -> None:
        deduplicated_df = batch.frame.dropDuplicates(["feed_id"])
        new_messages_df = deduplicated_df.join(
            self._seen.near(batch.frame), "feed_id", "left_anti"
        )
        validated_df = stage(validate_messages(new_messages_df, COLLECTIONS)).frame
        destination = F.when(F.col("is_valid"), F.col("collection_name")).otherwise(
            QUARANTINE
        )
        run_in_parallel(
            self.spark,
            lambda: self.messages.append(
                batch_id, validated_df.withColumn("destination", destination)
            ),
            lambda: self._counts.append(batch_id, _daily_counts(validated_df)),
        )
        # Commit the ids last, so a retry of an incomplete batch still treats its messages as new.
        self._seen.append(batch_id, validated_df)

    def current(self) -> DataFrame:
        """Return counts of valid, invalid and late messages per collection and change date."""
        return (
            self._counts.read()
            .groupBy(*_DAILY_KEY_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )


def _daily_counts(validated_df: DataFrame) -> DataFrame:
    changed_at = F.col("changed_at")
    received_at = F.col("received_at")
    return validated_df.groupBy(
        target_collection(),
        F.coalesce(changed_at, received_at).cast("date").alias("change_day"),
    ).agg(
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.count_if(received_at > changed_at + F.expr(_LATENESS_THRESHOLD)).alias(
            "n_late"
        ),
    )
