"""Detect benchmark passages in training documents, allowing for token substitutions.

Documents are joined to the benchmark on spaced seeds, which produces no false negatives. Each
candidate match is then verified token by token.

Everything runs in the JVM. Corpus seeds are prefiltered with a fixed-size Bloom filter, so only
likely hits are shuffled, regardless of benchmark size. To limit join skew, a seed that many items
share, such as a question stem, is extended with more tokens until few windows share it. A document
containing that stem is then not compared with all of those items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbasket.llm.expressions import index_range, text_or_empty
from reelbasket.llm.selection import document_key, exclude_by_key
from reelbasket.llm.spaced_seeds import SpacedSeeds, get_hashed_offsets
from reelbasket.operators.frames import literal_frame
from reelbasket.runtime.staging import stage_table

# Thai, Lao, Burmese, Khmer, kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)
_TOKEN_PATTERN = rf"(?:[a-z]++|(?![{_UNSPACED_SCRIPT_RANGES}])[\p{{L}}\p{{N}}\p{{M}}])++|[\p{{L}}\p{{N}}]\p{{M}}*+"

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_SEED = 3
# Seeds in more benchmark windows than this count as common. Affects performance, never results.
_MOST_WINDOWS_PER_SEED = 64


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all document windows that match a window of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, the window's ``start`` and ``end`` token offsets, and the ``substitutions``
    and ``item_id`` of the closest item, with ties broken by smallest id. Tokens are runs of letters
    and digits, or single characters in scripts without spaces; case and punctuation are ignored. An
    item shorter than a window must match in full, with at most the same substitution rate. Items
    have no minimum length, so remove one-word answers from the benchmark unless they should match.

    Texts are never truncated, and null or empty texts have no tokens. Null ids are reported as
    null, windows from duplicate rows are deduplicated, and other columns are ignored.
    """
    return (
        _compute_overlaps(docs, benchmark, seeds).select("key.doc_id", "*").drop("key")
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and overlap statistics.

    ``overlap_tokens`` counts the tokens covered by the windows from :func:`find_overlaps`;
    ``substitutions`` and ``item_id`` describe the closest match. Duplicate rows are preserved.
    An empty benchmark flags no documents, and empty ``docs`` produces an empty result.
    """
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_tokens = F.greatest(
        F.col("end") - F.greatest(F.col("start"), prev_max_end), F.lit(0)
    )
    overlap_stats = stage_table(
        _compute_overlaps(docs, benchmark, seeds)
        .withColumn("new_tokens", new_tokens)
        .groupBy("key")
        .agg(F.sum("new_tokens").alias("overlap_tokens"), _closest_match())
    )
    docs_with_stats = docs.select(document_key()).join(
        overlap_stats.lookup, "key", "left"
    )
    return docs_with_stats.select(
        "key.doc_id",
        F.isnotnull("overlap_tokens").alias("contaminated"),
        F.zeroifnull("overlap_tokens").alias("overlap_tokens"),
        "closest.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_overlaps` finds no match."""
    return exclude_by_key(
        docs, document_key(), _find_verified_matches(docs, benchmark, seeds)
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    span_cols = ["key", "start", "end"]
    best_matches = (
        _find_verified_matches(docs, benchmark, seeds)
        .groupBy(*span_cols)
        .agg(_closest_match())
    )
    return best_matches.select(*span_cols, "closest.*")


def _closest_match() -> Column:
    return F.min(F.struct("substitutions", "item_id")).alias("closest")


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return verified windows, one row per matching seed. The closest match's count is exact."""
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    context_offset = start - F.col("context_start")
    in_bounds = (start >= 0) & (context_offset + length <= F.size("context"))
    matching_tokens = F.filter(
        "window", lambda token, i: token == F.get("context", context_offset + i)
    )
    substitutions = length - F.size(matching_tokens)
    return (
        _build_candidate_pairs(docs, benchmark, seeds)
        .filter(in_bounds & (substitutions <= F.col("tolerance")))
        .select(
            "key",
            start.alias("start"),
            (start + length).alias("end"),
            substitutions.alias("substitutions"),
            "item_id",
        )
    )


def _build_candidate_pairs(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join each seed hit in a document to its candidate benchmark windows."""
    entries, masks = _build_seed_index(benchmark, seeds)
    index = stage_table(entries)
    hits = _find_candidate_hits(docs, index.frame, masks, seeds)
    while True:
        extendable_entries = index.frame.filter("NOT is_final")
        seed_counts = extendable_entries.groupBy("seed").count()
        common_seeds = stage_table(
            seed_counts.filter(F.col("count") > _MOST_WINDOWS_PER_SEED)
        )
        if not common_seeds.rows:
            return hits.join(index.lookup, "seed")
        common_entries = stage_table(
            extendable_entries.join(common_seeds.lookup, "seed", "left_semi")
        ).frame
        other_entries = index.frame.join(common_seeds.lookup, "seed", "left_anti")
        index = stage_table(
            other_entries.unionByName(_index_by_rare_tokens(common_entries))
        )
        hits = _apply_bloom_filter(
            _explode_common_seed_hits(hits.join(common_seeds.lookup, "seed", "left")),
            index.frame,
        )


def _build_seed_index(
    benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, list[str]]:
    """Return every ``seed`` and ``offset`` of each distinct ``window``, plus the masks used."""
    n_windows = F.greatest(F.size("tokens") - seeds.window + 1, F.lit(1))
    windows = stage_table(
        benchmark.select("item_id", _token_hashes())
        .withColumn("start", F.explode(index_range(n_windows)))
        .groupBy(F.slice("tokens", F.col("start") + 1, seeds.window).alias("window"))
        .agg(F.min("item_id").alias("item_id")),
        lengths=F.collect_set(F.size("window")),
    )
    lengths = sorted({seeds.window, *windows.metrics["lengths"]} - {0})
    placements = [
        (n, mask, offset) for n in lengths for mask, offset in seeds.placements(n)
    ]
    placement_rows = (
        {
            "length": n,
            "tolerance": seeds.tolerance(n),
            "offset": offset,
            "steps": _steps(mask, seeds),
        }
        for n, mask, offset in placements
    )
    schema = "length int, tolerance int, offset int, steps array<int>"
    placements_df = F.broadcast(
        literal_frame(benchmark.sparkSession, placement_rows, schema)
    )
    entries = windows.frame.join(
        placements_df, F.size("window") == F.col("length")
    ).drop("length")
    masks = sorted({mask for _, mask, _ in placements})
    seed = _seed_hash("window", "offset", seeds)
    return entries.withColumns({"seed": seed, "is_final": F.lit(False)}), masks


def _find_candidate_hits(
    docs: DataFrame, index: DataFrame, masks: Sequence[str], seeds: SpacedSeeds
) -> DataFrame:
    """Return document seeds that pass the Bloom filter, with surrounding tokens as ``context``."""
    # These steps compile into one loop over a document's tokens, so only passing rows are copied.
    doc_seeds = (
        docs.select(document_key(), _token_hashes())
        .withColumn("position", F.explode(index_range(F.size("tokens"))))
        .withColumn(
            "steps", F.explode(F.array(*(F.lit(_steps(mask, seeds)) for mask in masks)))
        )
        .withColumn("seed", _seed_hash("tokens", "position", seeds))
    )
    context_start = F.greatest(F.col("position") - seeds.window, F.lit(0))
    return _apply_bloom_filter(doc_seeds, index).select(
        "key",
        "seed",
        "position",
        context_start.alias("context_start"),
        F.slice("tokens", context_start + 1, 2 * seeds.window).alias("context"),
    )


def _apply_bloom_filter(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the rows whose ``seed`` passes a Bloom filter built from the seeds in ``index``."""
    slot = F.col("seed").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_exprs = (
        f"shiftleft(1L, int((seed >> {58 - 6 * n}) & 63))"
        for n in range(_BITS_PER_SEED)
    )
    bits = F.expr(" | ".join(bit_exprs))
    bloom = index.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("set_bits"))
    is_set = (slot == F.col("slot")) & (F.col("set_bits").bitwiseAND(bits) == bits)
    return rows.join(F.broadcast(bloom), is_set).drop("slot", "set_bits")


def _index_by_rare_tokens(entries: DataFrame) -> DataFrame:
    """Reindex windows by their seed combined with each of their rarest non-seed tokens.

    With t substitutions remaining, at least one of any t + 1 tokens must match. Each new entry
    covers the matches in which its token is the rarest matching one. Rarer tokens are therefore
    set to null as substitutions, and windows that differ only in those tokens are deduplicated.
    """
    entry_cols = entries.columns
    join_keys = ["seed", "distance", "token"]
    distance = F.col("at") - F.col("offset")
    tokens = (
        entries.select("*", F.posexplode("window").alias("at", "token"))
        .withColumn("distance", distance)
        .filter(F.isnotnull("token") & ~F.array_contains("steps", distance))
    )
    token_counts = stage_table(
        tokens.groupBy(join_keys).count().filter(F.col("count") > 1)
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "at")))["at"].alias(
        "rarest"
    )
    ranked = (
        tokens.join(token_counts.lookup, join_keys, "left")
        .groupBy(entry_cols)
        .agg(by_rarity)
    )
    remaining_substitutions = F.col("tolerance") - F.size(F.filter("window", F.isnull))
    selected_positions = F.posexplode(
        F.slice("rarest", 1, remaining_substitutions + 1)
    ).alias("rank", "at")
    rarer_positions = F.slice("rarest", 1, F.col("rank"))
    extended_entries = ranked.select("*", selected_positions).withColumns(
        {
            "seed": F.xxhash64("seed", distance, F.get("window", F.col("at"))),
            "steps": F.array_append("steps", distance),
            "window": F.transform(
                "window", lambda x, i: F.when(~F.array_contains(rarer_positions, i), x)
            ),
        }
    )
    # If all non-seed tokens may be substituted, the seed alone is also a match.
    is_seed_sufficient = F.size("window") - F.size(F.array_distinct("steps")) <= F.col(
        "tolerance"
    )
    seed_tokens = F.transform(
        "window", lambda x, i: F.when(F.array_contains("steps", i - F.col("offset")), x)
    )
    seed_only_entries = entries.filter(is_seed_sufficient).withColumns(
        {"window": seed_tokens, "is_final": F.lit(True)}
    )
    grouped = (
        extended_entries.select(entry_cols)
        .unionByName(seed_only_entries)
        .groupBy([c for c in entry_cols if c != "item_id"])
    )
    return grouped.agg(F.min("item_id").alias("item_id"))


def _explode_common_seed_hits(hits: DataFrame) -> DataFrame:
    """Add one extended-seed row per context token for hits on common seeds (non-null ``count``)."""
    start_offset = F.col("context_start") - F.col("position")
    extended_seeds = F.transform(
        "context", lambda token, i: F.xxhash64("seed", start_offset + i, token)
    )
    extra_seeds = F.when(F.isnotnull("count"), extended_seeds).otherwise(F.array())
    return hits.withColumn(
        "seed", F.explode(F.array_append(extra_seeds, F.col("seed")))
    ).drop("count")


def _token_hashes() -> Column:
    """Build the hashed ``tokens`` column. Using a generator prevents inlining and recomputation."""
    tokens = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN_PATTERN), 0)
    return F.explode(
        F.array(F.transform(tokens, lambda token: F.xxhash64(token)))
    ).alias("tokens")


def _steps(mask: str, seeds: SpacedSeeds) -> list[int]:
    """Return the mask's offsets, padded with the last one so all masks share a hash expression."""
    steps = get_hashed_offsets(mask)
    return steps + steps[-1:] * (seeds.weight - len(steps))


def _seed_hash(tokens_col: str, position_col: str, seeds: SpacedSeeds) -> Column:
    """Hash the row's ``steps`` together with the tokens at those offsets from ``position_col``."""
    steps = [F.get("steps", i) for i in range(seeds.weight)]
    mask_signature = sum(
        F.call_function("shiftleft", F.lit(1).cast("long"), step) for step in steps
    )
    return F.xxhash64(
        mask_signature,
        *(F.get(tokens_col, F.col(position_col) + step) for step in steps),
    )
