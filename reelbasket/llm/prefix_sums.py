"""Running totals over ordered rows, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelbasket.runtime.staging import stage_table


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    order_cols: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over preceding rows with the same ``group_cols``.

    Rows are range-partitioned evenly, so a large group is spread across many tasks. Each partition
    computes a local running sum and adds the total of earlier partitions. Null keys form their own
    group. ``df`` is read twice, first to sample the range bounds, so it should be cheap or staged.
    """
    staged = stage_table(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(F.lit(0).alias("_all"), *group_cols),
            }
        ),
        last_range=F.max("_range"),
    )
    # Only a partition's first group can start in an earlier one, leaving at most one row per partition.
    offsets_df = (
        staged.frame.groupBy("_range", "_group")
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(
            "_carried",
            _exclusive_running_sum(
                value_col, Window.partitionBy("_group").orderBy("_range")
            ),
        )
        .filter(F.col("_carried") != 0)
        .drop(value_col)
    )
    local_sum = _exclusive_running_sum(
        value_col, Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    )
    return (
        staged.frame.repartitionById((staged.metrics["last_range"] or 0) + 1, "_range")
        .join(F.broadcast(offsets_df), ["_range", "_group"], "left")
        .select(*df.columns, (local_sum + F.zeroifnull("_carried")).alias(output_col))
    )


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)
