"""Base class for all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelbasket.runtime.staging import StagedFrame, staged_briefly


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results under ``folder``.

    Restarting with the same ``folder`` resumes from the checkpoint. Spark retries at most the last
    batch, with its original batch id, so :meth:`store` must be idempotent.
    """

    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch: StagedFrame, batch_id: int) -> None:
        """Apply one batch of transformed rows to the stored results."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the cumulative result of all batches stored so far."""

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream_df).awaitTermination()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering a batch every ``interval`` (e.g. ``"1 minute"``).

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._take_over)
            .start()
        )

    def _take_over(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs stateful operators exactly once, however often ``store`` reads the batch. It
        # also moves the batch out of the streaming session, where AQE may be disabled.
        with staged_briefly(batch_df, reader=self.spark) as staged_batch:
            self.store(staged_batch, batch_id)
