"""Tests for arbitrary-length JSON numbers against exact arithmetic, using synthetic messages."""

import re
from decimal import Context, Decimal
from fractions import Fraction
from random import Random

from reelbasket.model.documents import COLLECTIONS, RATINGS
from reelbasket.operators.validation import parse_documents, validate_messages
from tests.comparison import collect_sorted_rows
from tests.tables import frame

RUN_LENGTHS = (1, 7, 8, 9, 14, 15, 16, 20, 40, 300, 321, 400, 770, 999, 1_100, 2_000)


def parse_exact_value(literal):
    """Parse a numeric literal as a Decimal, clamping the exponent to +/- one million.

    Larger exponents are effectively infinite for a mantissa of a few thousand digits.
    """
    mantissa, _, exponent = literal.lower().partition("e")
    return Decimal(f"{mantissa}e{max(-10**6, min(int(exponent or 0), 10**6))}")


def generate_number_literals():
    rng = Random(8)
    for n in RUN_LENGTHS:
        zeros = "0" * n
        nines = "9" * n
        digits = "".join(rng.choices("0123456789", k=n))
        yield from (
            f"5{zeros}e-{n}",
            f"50{zeros}e-{n}",
            f"10{zeros}E-{n}",
            f"1{zeros}1e-{n}",
        )
        yield from (
            f"0.{zeros}5e{n + 1}",
            f"0.{zeros}5e+{n + 2}",
            f"0.{zeros}1",
            f"-0.{zeros}1",
        )
        yield from (
            f"10.{zeros}",
            f"10.{zeros}1",
            f"9.{nines}",
            f"-0.{zeros}",
            f"7.{digits}",
        )
        yield from (
            f"5e{zeros}",
            f"5e-{zeros}1",
            f"5e+{zeros}1",
            f"0e{nines}",
            f"1{digits}",
        )
        yield from (
            f"1e{nines}",
            f"1e-{nines}",
            f"-1e-{nines}",
            f"3{digits}.{digits}e-{zeros}{n}",
        )
    # Midpoints between adjacent doubles, where the last digit determines the rounding direction.
    for midpoint in (
        1 + Fraction(1, 2**53),
        Fraction(1, 2**1075),
        Fraction(2**53 - 3, 2**1075),
    ):
        literal = format(
            Context(prec=2_000).divide(midpoint.numerator, midpoint.denominator), "f"
        )
        yield from (literal, f"{literal}{'0' * 900}1", f"{literal[:-1]}4{'9' * 900}")


def validate_ratings(spark, template, literals):
    rows = [
        (n, "ratings", template % (n, literal)) for n, literal in enumerate(literals)
    ]
    messages_df = frame(
        spark, rows, "feed_id long, collection_name string, body string"
    )
    return validate_messages(messages_df, COLLECTIONS).checkpoint()


def test_validation_results_and_parsed_values_match_exact_arithmetic(spark):
    literals = list(generate_number_literals())
    expected = [
        (n, float(parse_exact_value(x)), 1)
        for n, x in enumerate(literals)
        if 0 <= parse_exact_value(x) <= 10
    ]
    assert len(literals) / 3 < len(expected) < len(literals) - 50
    for extra_field in ("", ',"x":{"y":1,"y":2}'):
        template = '{"_id":%d,"averageRating": %s ,"numVotes":1' + extra_field + "}"
        validated_df = validate_ratings(spark, template, literals)
        assert (
            collect_sorted_rows(
                parse_documents(validated_df.filter("is_valid"), RATINGS)
            )
            == expected
        )
        assert collect_sorted_rows(validated_df.select("faults").distinct()) == [
            ([],),
            (["averageRating"],),
        ]


def test_integer_fields_reject_long_literals_and_keep_valid_values_exact(spark):
    template = (
        '{"x":%d,"_id":9223372036854775807,"averageRating":1.0000000000,"numVotes":%s}'
    )
    literals = [
        "2147483647",
        f"5{'0' * 400}e-400",
        f"5.{'0' * 2_000}",
        "9" * 20,
        "9" * 2_000,
    ]
    validated_df = validate_ratings(spark, template, literals)
    assert collect_sorted_rows(
        validated_df.select("feed_id", "document_id", "faults")
    ) == [
        (0, 2**63 - 1, []),
        *((n, None, ["numVotes"]) for n in range(1, 5)),
    ]


def test_malformed_long_numbers_are_rejected_as_invalid_json(spark):
    templates = [
        "0%s",
        "+%s",
        "--%s",
        ".%s",
        "%s.",
        "%se",
        "%se+-1",
        "1.%s.2",
        "1e%s.0",
        "%s 1",
    ]
    literals = [template % ("1" * 1_200) for template in templates]
    validated_df = validate_ratings(
        spark, '{"_id":%d,"averageRating":1,"numVotes":1,"x":%s}', literals
    )
    assert collect_sorted_rows(validated_df.select("faults").distinct()) == [
        (["#json"],)
    ]


def test_digits_inside_strings_are_preserved(spark):
    name = f'\\\\\\" 1.{"0" * 100}e100 \\\\'
    body = f'{{"_id":1,"primaryName":"{name}","x":[true,false,{"1" * 1_500}]}}'
    parsed_df = parse_documents(
        frame(spark, [(body,)], "body string"), COLLECTIONS["persons"]
    )
    assert parsed_df.first().primary_name == re.sub(r"\\(.)", r"\1", name)
