"""Normalize numeric literals in JSON text so that Spark parses and compares them correctly.

JSON allows any number of digits. Spark's parser rejects numbers with more than 1,000 and rounds the
rest to doubles before they can be compared. This module rewrites them as ``0.<digits>e<n>``: zeros
move into the exponent, and excess digits collapse to a single 1 (a sticky digit), which keeps the
value strictly within the same rounding interval. Integers that may fit in 64 bits, strings and
malformed numbers are left unchanged, so types are preserved and invalid JSON stays invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbasket.functions.binding import let

# Without a match, every number is a short integer, or has at most 15 digits and a small exponent.
_LONG_NUMBER_PATTERN = r"[0-9](?:[0-9]{19}|[0-9]{7}[.eE]|\.[0-9]{9}|[eE][-+]?[0-9]{3})"
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?|[-+.0-9eE]++|[^-+.0-9eE"]++'
_NUMBER_PATTERN = r"\A(?!-?[0-9]{1,19}\z)(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?)([0-9]++))?\z"
_NUMBER_PARTS = ("sign", "whole", "fraction", "exponent_sign", "exponent")
# Longer exponents are safe to truncate: at this many digits they already exceed any string length.
_EXPONENT_DIGITS = 15


def normalize_numbers_for_comparison(text: Column) -> Column:
    """Normalize numbers so that, as doubles, they compare exactly to bounds of up to 14 digits."""
    return _normalize_numbers(text, n_digits=14, max_exponent=300)


def normalize_numbers_for_parsing(text: Column) -> Column:
    """Normalize numbers so that each parses to the double nearest its exact value.

    The midpoint between two doubles has at most 768 significant digits.
    """
    return _normalize_numbers(text, n_digits=770, max_exponent=400)


def _normalize_numbers(text: Column, n_digits: int, max_exponent: int) -> Column:
    zero = F.lit("0")

    def to_scientific(number: Column) -> Column:
        digits = F.ltrim(F.concat(number["whole"], number["fraction"]), zero)
        significant = F.rtrim(digits, zero)
        sticky_digit = F.when(F.length(significant) > n_digits, "1").otherwise(zero)
        exponent_digits = F.left(
            F.ltrim(number["exponent"], zero), F.lit(_EXPONENT_DIGITS)
        )
        raw_exponent = F.concat(number["exponent_sign"], zero, exponent_digits).cast(
            "long"
        )
        exponent = raw_exponent + F.length(digits) - F.length(number["fraction"])
        clamped_exponent = F.least(
            F.greatest(exponent, F.lit(-max_exponent)), F.lit(max_exponent)
        )
        mantissa = F.concat(
            number["sign"],
            F.lit("0."),
            F.left(significant, F.lit(n_digits)),
            sticky_digit,
        )
        return F.concat(mantissa, F.lit("e"), clamped_exponent.cast("string"))

    def normalize_token(token: Column) -> Column:
        parts = (
            F.regexp_extract(token, _NUMBER_PATTERN, group).alias(name)
            for group, name in enumerate(_NUMBER_PARTS, 1)
        )
        return F.when(
            token.rlike(_NUMBER_PATTERN), let(F.struct(*parts), to_scientific)
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    normalized = F.array_join(F.transform(tokens, normalize_token), "")
    return F.when(text.rlike(_LONG_NUMBER_PATTERN), normalized).otherwise(text)
