"""Parquet file source and table replay for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbasket.streaming.job import StreamJob


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Stream the Parquet files in ``input_dir``, processing any backlog in size-limited batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(input_dir)


def replay_table(df: DataFrame, job: StreamJob, n_deliveries: int = 3) -> DataFrame:
    """Replay a stored table through a new streaming job and return the job's result.

    Rows are hash-partitioned into ``n_deliveries`` buckets. Like a scheduled job, the job stops
    after each bucket and resumes from its checkpoint for the next.
    """
    input_dir = f"{job.folder}/inbox"
    columns = job.input_schema.names
    hash_bucket = F.pmod(F.xxhash64(*columns), F.lit(n_deliveries))
    for bucket_id in range(n_deliveries):
        df.select(*columns).filter(hash_bucket == bucket_id).write.mode(
            "append"
        ).parquet(input_dir)
        job.catch_up(read_file_stream(job.spark, input_dir, job.input_schema))
    return job.current()
