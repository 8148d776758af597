"""Small test corpora. All texts are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.tables import frame

SCHEMA = "doc_id long, text string, lang string, source string"
BYTE_BPE = "byte_bpe_50k.json"

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    key row size count rank order copies kept peers origin quality fingerprint component_id first
    tokens seed position item_id shard slot toxic fold score spans start n_tokens n_words _range
""".split()

_SYLLABLES = "ba co di fu ge hi jo ka le mi no pu ra se ti vo wa zé".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, empty and very long texts, ties, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, "", "en", "web"),
    (-3, " \t\n\x0b\x0c\r ", "en", None),
    (-4, "One", None, "web"),
    (
        -5,
        "ÉCOLE École\u00a0école\u2003İ 🎬\x00\x1c\x85 <|endoftext|>  x's\r\n\n",
        "fr",
        "🎬",
    ),
    (-6, generate_text("long", 60_000), "en", "books"),
    (-7, "x" * 40_000, "en", "books"),
    (-8, generate_text("repeated", 40), "en", "web"),
    (-8, generate_text("repeated", 40), "en", "web"),
    (-8, generate_text("same id", 40), "en", "web"),
    (-9, generate_text("repeated", 40), "en", "\uffff"),
    (None, generate_text("no id", 40), "en", "web"),
    (None, generate_text("repeated", 40), None, ""),
    (2**63 - 1, generate_text("largest id", 40), "en", "web"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    return (
        frame(spark, padded_rows, SCHEMA)
        .withColumns(extra_columns)
        .repartition(partitions)
    )


@cache
def library_tokenizer(name: str = BYTE_BPE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text: str | None, name: str = BYTE_BPE) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
