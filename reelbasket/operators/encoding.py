"""One-hot encodings of memberships (distinct rows of ``basket`` and ``item``)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbasket.functions.arrays import collect_sorted_set
from reelbasket.operators.numbering import number_rows
from reelbasket.operators.partitioning import KeyLayout, partition_by_key
from reelbasket.runtime.staging import StagedFrame, stage

_MAX_VECTOR_SIZE = 2**31 - 1


def encode_dense(memberships: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row per basket with a flag per entry of ``columns``, which maps names to items."""
    return memberships.groupBy("basket").agg(
        *(
            F.bool_or(F.col("item") == item).alias(name)
            for name, item in columns.items()
        )
    )


class UnseenItemPolicy(StrEnum):
    """How to handle out-of-vocabulary items. ``KEEP`` maps them all to one extra index."""

    SKIP = "skip"
    KEEP = "keep"
    ERROR = "error"


class UnseenItemsError(ValueError):
    """Raised when items are not in the vocabulary."""


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from each ``item`` to a contiguous, zero-based ``index``.

    MLlib's indexers keep their vocabulary in one process. This one is only accessed through joins,
    so it may have any size. Null items are ignored.
    """

    table: StagedFrame

    @classmethod
    def fit(cls, memberships: DataFrame) -> Vocabulary:
        """Index the distinct items in ascending order."""
        return cls(stage(number_rows(_distinct_items(memberships), "item", "index")))

    @classmethod
    def load(cls, spark: SparkSession, path: str, item_col: str = "item") -> Vocabulary:
        """Read a saved vocabulary whose items are in ``item_col``."""
        stored_df = spark.read.parquet(path).select(
            F.col(item_col).alias("item"), "index"
        )
        table = stage(stored_df, size=F.zeroifnull(F.max("index") + 1))
        if table.metrics["size"] != table.rows:
            raise ValueError(f"The vocabulary in {path} is incomplete.")
        return cls(table)

    @property
    def size(self) -> int:
        return self.table.rows

    def save(self, path: str, item_col: str = "item") -> None:
        self.table.frame.withColumnRenamed("item", item_col).write.parquet(path)

    def extended(self, memberships: DataFrame) -> Vocabulary:
        """Append the unseen items in ascending order. Every known item keeps its index."""
        new_items = number_rows(self._unseen(memberships).frame, "item", "index")
        reindexed = new_items.withColumn("index", F.col("index") + self.size)
        return Vocabulary(stage(self.table.frame.unionByName(reindexed)))

    def indices(
        self, memberships: DataFrame, policy: UnseenItemPolicy = UnseenItemPolicy.SKIP
    ) -> DataFrame:
        """Return each ``basket`` with its sorted ``indices`` and unseen item count ``n_unseen``."""
        if (
            UnseenItemPolicy(policy) is UnseenItemPolicy.ERROR
            and (unseen := self._unseen(memberships)).rows
        ):
            example = unseen.metrics["first"]
            raise UnseenItemsError(
                f"{unseen.rows} items are unknown, such as {example!r}."
            )
        is_unseen = F.isnull("index") & F.isnotnull("item")
        fallback_index = F.when(
            is_unseen & F.lit(policy == UnseenItemPolicy.KEEP), self.size
        )
        item_layout = KeyLayout.of(memberships, "item")
        return (
            partition_by_key(
                item_layout.look_up(memberships, self.table, "left"),
                item_layout.n_rows,
                "basket",
            )
            .groupBy("basket")
            .agg(
                collect_sorted_set(F.coalesce("index", fallback_index)).alias(
                    "indices"
                ),
                F.count_if(is_unseen).alias("n_unseen"),
            )
        )

    def vectors(
        self, memberships: DataFrame, policy: UnseenItemPolicy = UnseenItemPolicy.SKIP
    ) -> DataFrame:
        """Like :meth:`indices`, but with ``features``: a sparse binary ``pyspark.ml`` vector."""
        n_features = self.size + (policy == UnseenItemPolicy.KEEP)
        if n_features > _MAX_VECTOR_SIZE:
            raise ValueError(
                f"A vector cannot have {n_features} positions; use the indices instead."
            )
        features = _binary_sparse_vector(F.col("indices"), n_features).alias("features")
        return self.indices(memberships, policy).select("basket", features, "n_unseen")

    def decode(self, vectors: DataFrame) -> DataFrame:
        """Decode ``features`` back into memberships of known items."""
        index = F.explode(active_indices(F.col("features"))).alias("index")
        return (
            vectors.select("basket", index)
            .join(self.table.lookup, "index")
            .drop("index")
        )

    def _unseen(self, memberships: DataFrame) -> StagedFrame:
        unseen = _distinct_items(memberships).join(
            self.table.lookup, "item", "left_anti"
        )
        return stage(unseen, first=F.min("item"))


def active_indices(vector: Column) -> Column:
    """Return the indices stored in a sparse vector."""
    return F.unwrap_udt(vector)["indices"].cast("array<long>")


def vector_size(vector: Column) -> Column:
    """Return the dimension of a sparse vector."""
    return F.unwrap_udt(vector)["size"]


def _distinct_items(memberships: DataFrame) -> DataFrame:
    return memberships.select("item").dropna().distinct()


def _binary_sparse_vector(indices: Column, n_features: int) -> Column:
    """Build a sparse binary vector inside the JVM via JSON, since Spark cannot cast to a vector."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(n_features).alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1), F.size(indices)).alias("values"),
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
