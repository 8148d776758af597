"""Entry points that run each operator with default parameters on the tables in a directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.llm.chat import format_chats
from reelbasket.llm.decontamination import detect_contamination
from reelbasket.llm.mixing import Recipe, plan_mix
from reelbasket.llm.personal_data import find_personal_data
from reelbasket.llm.quality import evaluate_quality
from reelbasket.llm.secret_scan import PATTERNS, find_secrets
from reelbasket.llm.sharding import assign_shards
from reelbasket.llm.simhash import find_near_duplicate_groups
from reelbasket.llm.token_counts import count_tokens
from reelbasket.llm.token_files import read_token_files, write_token_files
from reelbasket.llm.toxicity import train_toxicity_model
from reelbasket.runtime.workspace import new_scratch_dir

RECIPE = Recipe(weights=(5, 2, 1), budget=1.5, max_epochs=2)
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 1024
N_SHARDS = 16
TOXICITY_THRESHOLD = 0.7
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs applied to make its turns valid."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), RECIPE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the ``held_out`` third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans, with counts and a digest for the four most common kinds."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarise_spans(spans_df, COUNTED_PII_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans, with counts and a digest for those matching known patterns."""
    return _summarise_spans(
        find_secrets(read_table(spark, data_dir, "documents")), tuple(PATTERNS)
    )


def _summarise_spans(spans_df: DataFrame, counted_kinds: tuple[str, ...]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching item."""
    docs = read_table(spark, data_dir, "documents")
    return detect_contamination(docs, read_table(spark, data_dir, "benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating duplicates.

    ``law`` names the balancing metric. Assignments depend on the whole corpus, so ``grown_shard``
    (a document's shard if one more were added) cannot be predicted and is always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and return a manifest of the file contents."""
    return pack_and_list(
        read_table(spark, data_dir, "documents"), new_scratch_dir(spark, "tokens")
    )


def pack_and_list(
    docs: DataFrame,
    output_dir: str,
    tokenizer: str = TOKENIZER,
    eos_token_id: int = EOS_TOKEN_ID,
    n_epochs: int = 1,
) -> DataFrame:
    """Write token files to ``output_dir`` and read back each document's offset, length and checksum."""
    write_token_files(docs, output_dir, tokenizer, eos_token_id, n_epochs=n_epochs)
    tokens_df = read_token_files(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality flags relative to its language and source."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")
