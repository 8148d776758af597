"""Join selection decisions computed on narrow rows back to the full documents.

Ids may be null or duplicated, so the join key combines the document id with a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.operators.numbering import top_k_per_key
from reelbasket.runtime.staging import stage_table


def document_key(*columns: str) -> Column:
    """Build a null-safe ``key`` struct from the id, any extra ``columns`` and the text hash."""
    return F.struct("doc_id", *columns, F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def exclude_by_key(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``rejected``."""
    rejected_keys = stage_table(rejected.select("key").distinct())
    return (
        _to_keyed_rows(docs, key)
        .join(rejected_keys.lookup, "key", "left_anti")
        .select("row.*")
    )


def replicate_by_key(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in ``copy_counts``, repeated ``copies`` times."""
    matched_docs = join_documents(docs, key, copy_counts.select("key", "copies"))
    return matched_docs.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def join_documents(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Join each row of ``decisions`` to one matching row of ``docs``, added as the ``row`` struct.

    If several documents share a key, keep the first, ordered by the JSON of their non-text columns.
    """
    staged = stage_table(decisions)
    # Ranking prunes duplicate rows before the shuffle. The join reuses that shuffle only if both
    # keys have exactly the same type, including field nullability.
    key = key.cast(staged.frame.schema["key"].dataType).alias("key")
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return top_k_per_key(_to_keyed_rows(docs, key), ["key"], [tiebreaker], 1).join(
        staged.lookup, "key"
    )


def _to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key, F.struct("*").alias("row"))
