"""A mergeable quantile sketch stored as rows of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, VLDB 2019). Quantiles have a relative error of at most
1%, and sketches merge by adding counts, so the result does not depend on partitioning. A sketch
has at most about 115 buckets per power of ten, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + _RELATIVE_ERROR) / (1 - _RELATIVE_ERROR)
# Values below about 1e-6 share one bucket, which represents zero.
_ZERO_BUCKET = math.ceil(math.log(1e-6, _BUCKET_GROWTH_FACTOR))


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` per group, as rows of ``bucket`` and ``n``."""
    bucket = F.greatest(
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value_col)), F.lit(_ZERO_BUCKET)
    )
    return df.groupBy(*group_cols, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same values in ``group_cols``."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Per ``key``, the number of values ``n`` and a column for each named rank between 0 and 1."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("n").over(group_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(group_window)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimate = F.when(F.col("bucket") > _ZERO_BUCKET, bucket_value).otherwise(0.0)
    return (
        sketches_df.withColumn("reached", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            *(
                F.min(F.when(F.col("reached") >= q, estimate)).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
