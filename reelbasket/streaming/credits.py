"""Streaming job that cleans and deduplicates raw credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbasket.model.catalog import CREDIT
from reelbasket.model.dump import TITLE_PRINCIPALS
from reelbasket.operators.foreign_keys import drop_orphans
from reelbasket.plans.cleaning import credit_parent_keys, principal_credits
from reelbasket.runtime.staging import StagedFrame
from reelbasket.sources.batch_log import BatchLog
from reelbasket.sources.tables import Tables
from reelbasket.streaming.job import StreamJob


class CreditCleaningJob(StreamJob):
    """Append new credits from a stream of raw principal credits, partitioned by credit table.

    ``dump`` supplies the title and person keys, which are read once per start. Credits have no
    event time, so deduplication state never expires and no credit is ever appended twice.
    """

    input_schema = StructType(
        [TITLE_PRINCIPALS.schema[name] for name in ("tconst", "nconst", "category")]
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, dump: Tables) -> None:
        super().__init__(spark, folder)
        self._parents = credit_parent_keys(dump)
        self._credits = BatchLog(spark, f"{folder}/credits", CREDIT.schema, ("bridge",))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate credits, emitting only those not seen in an earlier batch.

        An aggregation keeps one state row per credit and, unlike ``dropDuplicates``, combines
        duplicates before the shuffle. Each batch has a unique timestamp that is stable across
        retries, so a credit is new if all its rows have the same timestamp.
        """
        credits_df = (
            principal_credits(stream_df)
            .dropna()
            .withColumn("batch_time", F.current_timestamp())
        )
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        return (
            credits_df.groupBy(*CREDIT.columns)
            .agg(is_new)
            .filter("is_new")
            .drop("is_new")
        )

    def store(self, batch: StagedFrame, batch_id: int) -> None:
        self._credits.append(batch_id, drop_orphans(batch.frame, self._parents))

    def current(self) -> DataFrame:
        return self._credits.read().select("bridge", "tconst", "nconst")
