"""Grouping rare spellings under the much more frequent words that are one edit away.

An edit touches one half of a word, so two near words share their first half or their last. The
vocabulary is therefore shuffled into lists of words with a common half, and :mod:`sorted_scan`
finds the pairs in each sorted list. A list that is too long for one task is halved again in the
same way, which loses no pair. The vocabulary is neither broadcast nor collected.
"""

from __future__ import annotations

from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.llm.expressions import text_or_empty
from reelbasket.llm.sorted_scan import find_pairs_one_edit_apart
from reelbasket.llm.workers import Batches, map_batches
from reelbasket.operators.frames import union_all
from reelbasket.runtime.staging import stage_table

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
# Shorter words are too often one edit away from an unrelated one.
MIN_LENGTH = 7

# A list holds words ``head + middle + tail`` whose middle has ``span`` code points or one more.
_BLOCKING_KEY = ["head", "tail", "span"]
_PAIR_SCHEMA = "word string, n long, other string, other_n long"
_ROWS_PER_SCAN = 30_000


def extract_word_occurrences(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of ``letters``, with A to Z in lower case.

    Most runs are too short to be grouped, and those under ``min_length`` never become rows.

    Texts of any length are read whole, and null or empty ones have no words. Null ids and repeated
    rows count like any other row, and other columns are ignored.
    """
    runs = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letters}{{{max(min_length, 1)},}}"), 0
    )
    is_ascii = F.octet_length("word") == F.length("word")
    folded = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    # As a generator's output, the folded word is not computed again for every later use.
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.explode(F.array(folded)).alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    list_size: int = 20_000,
) -> DataFrame:
    """One row for each ``word`` of ``min_length`` code points that occurs ``min_count`` times.

    ``n`` counts its occurrences, and ``n_near`` the listed words that differ from it by one
    inserted, deleted or replaced code point. The most frequent of those, among equals the first in
    code-point order, is its ``form`` if it occurs at least ``dominance`` times as often. ``form_n``
    is that count, and both are null otherwise. ``root`` is the end of the chain of forms, or else
    the word itself.

    Null words and other columns are ignored, words of any length are compared whole, and no rows
    give no rows. ``list_size`` bounds the lists that a task scans and never changes the result.
    """
    if dominance <= 1:
        raise ValueError("A form must be more frequent than its variants.")
    long_enough = occurrences.filter(F.length("word") >= min_length)
    counts = long_enough.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage_table(counts.filter(F.col("n") >= min_count)).frame

    both_ways = F.stack(
        F.lit(2), "word", "n", "other", "other_n", "other", "other_n", "word", "n"
    )
    pairs = find_similar_word_pairs(vocabulary, list_size)
    is_dominant = F.col("other_n") >= dominance * F.col("n")
    rank = F.struct(
        -F.col("other_n"), F.col("other").alias("form"), F.col("other_n").alias("n")
    )
    words = stage_table(
        pairs.select(both_ways.alias(*pairs.columns))
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.count("other").alias("n_near"),
            F.min(F.when(is_dominant, rank)).alias("best"),
        )
        .select("word", "best.form", "n", "n_near", F.col("best.n").alias("form_n"))
    ).frame
    root = F.coalesce("root", "form", "word").alias("root")
    return words.join(_resolve_root_forms(words), "form", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, list_size: int = 20_000
) -> DataFrame:
    """Each pair of the distinct words (``word``, ``n``) that is one edit apart, once.

    Returns the smaller ``word`` with its ``n``, and the ``other`` with its ``other_n``. A word has
    fewer partners than twice the alphabet for each of its gaps, however large the vocabulary is.
    """
    lists = _build_candidate_blocks(vocabulary, list_size).repartition(*_BLOCKING_KEY)
    ordered = lists.sortWithinPartitions(*_BLOCKING_KEY, "middle")
    # An insertion into a run of equal letters may lie in either half.
    return map_batches(ordered, _scan_blocks, _PAIR_SCHEMA).distinct()


def _build_candidate_blocks(vocabulary: DataFrame, list_size: int) -> DataFrame:
    """Deal the words into lists such that any two near words meet in one."""
    length, nothing = F.length("word"), F.lit("")
    crowded = vocabulary.select(
        nothing.alias("head"),
        F.col("word").alias("middle"),
        nothing.alias("tail"),
        F.explode(F.array(length, length - 1)).alias("span"),
        "n",
    )
    ready = []
    while True:
        lists = _split_blocks(crowded)
        # A list that cannot be halved has at most two free letters, so the alphabet bounds it.
        sizes = lists.filter(F.col("span") > 1).groupBy(_BLOCKING_KEY).count()
        too_long = stage_table(sizes.filter(F.col("count") > list_size))
        if not too_long.rows:
            return union_all([*ready, lists])
        ready.append(lists.join(too_long.lookup, _BLOCKING_KEY, "left_anti"))
        crowded = stage_table(
            lists.join(too_long.lookup, _BLOCKING_KEY, "left_semi")
        ).frame


def _split_blocks(lists: DataFrame) -> DataFrame:
    """Each word twice: with the first half of its middle fixed, and with the last half fixed."""
    middle, span = F.col("middle"), F.col("span")
    first = F.shiftright(span, 1)
    last = span - first
    edited_late = F.struct(
        F.concat("head", F.left(middle, first)).alias("head"),
        F.substr(middle, first + 1).alias("middle"),
        "tail",
        last.alias("span"),
    )
    edited_early = F.struct(
        "head",
        F.left(middle, F.length(middle) - last).alias("middle"),
        F.concat(F.right(middle, last), "tail").alias("tail"),
        first.alias("span"),
    )
    unchanged = F.array(F.struct("head", "middle", "tail", "span"))
    parts = F.when(span > 1, F.array(edited_late, edited_early)).otherwise(unchanged)
    return lists.select(F.inline(parts), "n")


def _scan_blocks(batches: Batches) -> Batches:
    for rows in _rebatch_by_block(batches):
        one, two = find_pairs_one_edit_apart(
            rows["middle"].to_pylist(), _block_start_mask(rows)
        )
        # Two words with the longer middle also meet in the lists of their own length.
        is_short = pc.utf8_length(rows["middle"]).to_numpy() == rows["span"].to_numpy()
        wanted = is_short[one] | is_short[two]
        one, two = one[wanted], two[wanted]
        words = pc.binary_join_element_wise(
            rows["head"], rows["middle"], rows["tail"], ""
        )
        in_order = pc.less(words.take(one), words.take(two)).to_numpy(
            zero_copy_only=False
        )
        one, two = np.where(in_order, one, two), np.where(in_order, two, one)
        columns = [
            column.take(side) for side in (one, two) for column in (words, rows["n"])
        ]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _rebatch_by_block(batches: Batches) -> Batches:
    """Regroup sorted rows into batches that end where a list does."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _ROWS_PER_SCAN:
            rows = pa.concat_batches(held)
            last_start = np.flatnonzero(_block_start_mask(rows))[-1]
            held = [rows[last_start:]]
            if last_start:
                yield rows[:last_start]
    if any(map(len, held)):
        yield pa.concat_batches(held)


def _block_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    changes = [pc.not_equal(rows[name][1:], rows[name][:-1]) for name in _BLOCKING_KEY]
    return np.append(
        True, np.any([c.to_numpy(zero_copy_only=False) for c in changes], axis=0)
    )


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """The ``root`` of each ``form`` that has a form itself. Every pass doubles the reach."""
    variants = words.filter(F.isnotnull("form"))
    links = variants.select(F.col("word").alias("form"), F.col("form").alias("root"))
    reached = stage_table(
        links.join(variants.select("form").distinct(), "form", "left_semi")
    )
    while True:
        jumped = reached.frame.join(
            reached.lookup.toDF("root", "further"), "root", "left"
        )
        moved = stage_table(
            jumped.select(
                "form", F.coalesce("further", "root").alias("root"), "further"
            ),
            n_moved=F.count("further"),
        )
        if not moved.metrics["n_moved"]:
            return reached.lookup
        reached = replace(moved, frame=moved.frame.drop("further"))
