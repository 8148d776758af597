"""Text column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def id_and_text() -> list[Column]:
    """Return the two columns that Python workers expect: a 64-bit id and valid UTF-8 text."""
    text = F.make_valid_utf8(text_or_empty())
    return [F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")]


def split_words(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{ASCII_SPACE}]+"), 0)


def count_non_letters(text: Column) -> Column:
    """Count the characters that are not letters, combining marks or ASCII whitespace."""
    return F.regexp_count(text, F.lit(rf"[^\p{{L}}{ASCII_SPACE}\p{{M}}]"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression referenced inside a lambda is re-evaluated for every element, and the optimiser
    may inline a named column there. Over the words of a long text, that would take quadratic time.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 if both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def hash_to_uniform(*columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that depends only on the given values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52
