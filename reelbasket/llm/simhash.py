"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the join, so the cost
of a group depends on its number of distinct fingerprints rather than its size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.llm.expressions import text_or_empty
from reelbasket.llm.hamming_join import link_fingerprints
from reelbasket.llm.selection import document_key, replicate_by_key
from reelbasket.llm.shingles import shingle_hashes
from reelbasket.llm.workers import Batches, map_batches
from reelbasket.operators.graph import connected_components
from reelbasket.runtime.staging import stage_table

_BLOCK_SIZE = 1 << 17
_HASHES_PER_COUNT = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. The search is exact;
    ``block_size`` only limits the work per task.

    Null texts and texts without words have fingerprint 0 and are linked normally. Very long texts
    are not truncated. Links depend only on the text, and duplicate rows are each reported.
    ``component_id`` is null only if all ids in the component are null. Empty input returns no rows.
    """
    components = _assign_components(docs, shingle_words, max_distance, block_size)
    return components.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Keep one row per component of :func:`find_near_duplicate_groups`, choosing the smallest id."""
    components = _assign_components(docs, shingle_words, max_distance, block_size)
    canonical_keys = components.select(F.col("first").alias("key")).distinct()
    return replicate_by_key(
        docs, document_key(), canonical_keys.withColumn("copies", F.lit(1))
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> np.int64:
    """Compute the text's SimHash: the bits that are set in more than half of its shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``first``)."""
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    doc_fingerprints = stage_table(
        map_batches(texts, partial(_fingerprint_batches, shingle_words), schema)
    ).frame

    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = stage_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("n_rows")
        )
    ).frame
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, block_size
    )
    components = connected_components(stage_table(edges).frame).withColumnRenamed(
        "member", "fingerprint"
    )
    duplicates = stage_table(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter((F.col("n_rows") > 1) | F.isnotnull("component"))
        .select(
            "fingerprint",
            "rank",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_keys = duplicates.frame.groupBy("component").agg(
        F.min("rank")["key"].alias("first")
    )
    canonical_by_fingerprint = stage_table(
        duplicates.frame.join(
            duplicates.derived_lookup(canonical_keys), "component"
        ).select("fingerprint", "first")
    )
    return doc_fingerprints.join(
        canonical_by_fingerprint.lookup, "fingerprint", "left"
    ).withColumn("first", F.coalesce("first", "key"))


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = (
            compute_fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": np.fromiter(fingerprints, np.int64)}
        )
