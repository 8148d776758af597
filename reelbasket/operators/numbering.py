"""Numbering and ranking ordered rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbasket.operators.partitioning import task_count
from reelbasket.runtime.staging import stage, stage_packed, stage_table


def number_rows(
    df: DataFrame,
    order_col: str,
    output_col: str,
    within: Sequence[str] = (),
    min_required_number: int = 0,
    n_rows: int = 0,
) -> DataFrame:
    """Add a 0-based row number ``output_col``, ordered by ``order_col`` per non-null ``within`` key.

    Rows are range-partitioned evenly, which spreads a large group over many tasks. Ids are
    consecutive within a partition, so one offset per group and partition converts them to row
    numbers. Numbers below ``min_required_number`` may be null, so small groups need no offsets.
    If ``n_rows`` is known and large, it determines the number of partitions.
    """
    offset_key = [*within, "_range"]
    n_partitions = task_count(df, n_rows)
    stage_fn, partition_args = (
        (stage_packed, [n_partitions]) if n_partitions else (stage_table, [])
    )
    # Range boundaries are sampled, so stage the result to give both passes the same partitions.
    partitioned = stage_fn(
        df.repartitionByRange(*partition_args, *within, order_col)
        .sortWithinPartitions(*within, order_col)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    ).frame
    running_count = F.sum("_size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = stage(
        partitioned.groupBy(*offset_key)
        .agg(F.count("*").alias("_size"), F.max("_id").alias("_last_id"))
        .withColumn("_last_number", running_count - 1)
        .filter(F.col("_last_number") >= min_required_number)
        .select(
            *offset_key, (F.col("_last_number") - F.col("_last_id")).alias("_offset")
        )
    )
    with_offsets = partitioned.join(offsets.lookup, offset_key, "left")
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias(output_col)
    )


def paginate(
    df: DataFrame,
    within: Sequence[str],
    value_col: str,
    page_size: int,
    output_col: str,
) -> DataFrame:
    """Split each group's sorted values into ``output_col`` arrays with a 1-based ``page_number``."""
    if page_size < 1:
        raise ValueError(f"A page must hold at least one entry, got {page_size}.")
    numbered = number_rows(
        df.select(*within, value_col), value_col, "_position", within, page_size
    )
    page_index = F.call_function("div", F.zeroifnull("_position"), F.lit(page_size))
    return numbered.groupBy(
        *within, (page_index + 1).cast("int").alias("page_number")
    ).agg(F.sort_array(F.collect_list(value_col)).alias(output_col))


def top_k_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based rank as the first column, ``place``.

    Each task emits at most ``k`` rows.
    """
    # The limit produces a single sorted partition, so these ids are consecutive from 0.
    rank = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their 1-based rank in ``place``.

    Spark applies the rank limit in every task before the shuffle, so even a heavily skewed key
    shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
