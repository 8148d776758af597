"""Dictionary encoding of frequent items as small integers, in ascending order of frequency.

Integers are cheaper to shuffle and compare than names, and they can index bitmaps. With this order,
an itemset is keyed by its rarest item, which has the fewest baskets to search. The most frequent
item, which may occur in most baskets, sorts last and has no suffix to mine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbasket.operators.numbering import number_rows
from reelbasket.runtime.staging import stage


class ItemCodes:
    """Maps each frequent ``item`` to a 0-based ``code``, ordered by ``freq`` within its segment."""

    def __init__(self, frequent_items: DataFrame, segment: Sequence[str] = ()) -> None:
        counts = stage(frequent_items.withColumn("rank", F.struct("freq", "item")))
        if counts.is_small:
            row_number = F.row_number().over(
                Window.partitionBy(*segment).orderBy("rank")
            )
            numbered = counts.frame.withColumn("code", row_number - 1)
        else:
            numbered = number_rows(counts.frame, "rank", "code", segment)
        self.segment = list(segment)
        self.table = stage(
            numbered.select(*segment, "item", "freq", F.col("code").cast("int")),
            width=F.zeroifnull(F.max("code") + 1),
        )

    @property
    def width(self) -> int:
        """The maximum number of codes in any segment."""
        return self.table.metrics["width"]

    def merged_baskets(self, baskets: DataFrame) -> DataFrame:
        """Encode baskets keyed by ``_branch`` and merge duplicates by summing their weights.

        Baskets with fewer than two codes are dropped.
        """
        encoded = self.encode(
            baskets.select(*self.segment, "_branch", "weight", "items"), "items"
        )
        multi_item_baskets = encoded.filter(F.size("items") > 1)
        return multi_item_baskets.groupBy(*self.segment, "items").agg(
            F.sum("weight").alias("weight")
        )

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the items in ``column`` with sorted codes, dropping rows with no frequent items.

        The other columns must uniquely identify each row.
        """
        return self._translate(df, column, "item", "code")

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the codes in ``column`` with sorted items. Input rows must be distinct."""
        keyed = df.withColumn("_codes", F.col(column))
        return self._translate(keyed, column, "code", "item").drop("_codes")

    def _translate(
        self, df: DataFrame, column: str, source_col: str, target_col: str
    ) -> DataFrame:
        key_cols = [name for name in df.columns if name != column]
        return (
            df.select(*key_cols, F.explode(column).alias(source_col))
            .join(self.table.lookup.drop("freq"), [*self.segment, source_col])
            .groupBy(key_cols)
            .agg(F.sort_array(F.collect_list(target_col)).alias(column))
        )
