"""Compare anchor-based PII detection with regex scans. All addresses, numbers and secrets are fake."""

import re
import time
from random import Random

import pytest

from reelbasket.llm.personal_data import find_personal_data, find_spans, redacted
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


def passes_luhn(value):
    digits = [int(digit) for digit in re.sub(r"\D", "", value)][::-1]
    total = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(re.findall(r"\d", value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_common_pii_spans_match_regex_reference():
    rng, seen_kinds = Random(4), set()
    fragments = [*"@@..+- ()1207aZé🎬İ٣\n\x00", "a@b.c", ".1.2", "256"]
    fragments += ["4111 1111 1111 1111", "+1 555"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = reference_pii_spans(text)
        seen_kinds.update(kind for kind, *_ in expected)
        assert [
            span for span in find_spans(text) if span.kind in PATTERNS
        ] == expected, text
    assert seen_kinds == PATTERNS.keys()


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("to rené.ö@exämple.org.", "to [UNICODE_EMAIL]."),
        ("to éan@example.org.", "to [UNICODE_EMAIL]."),
        ("to ann [AT] example (dot) org.", "to [SPELLED_EMAIL]."),
        ("from 2001:DB8::8a2e:370, then", "from [IPV6], then"),
        ("at 221B Old Baker Street, then", "at [STREET], then"),
        ("Phone: (555) 010-0199.", "Phone: [LOCAL_PHONE]."),
        ("ftp://ann:hunter2@host/x", "ftp://[LOGIN]@host/x"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 now", "IBAN: [IBAN] now"),
        (
            "pay GB82WEST12345698765432 or BE68 5390 0754 7034 EUR",
            "pay [IBAN] or [IBAN] EUR",
        ),
        ("Authorization: Bearer made.up-0123456789", "Authorization: Bearer [BEARER]"),
        (
            "in der Musterstraße 12a, Kölner Str. 5",
            "in der [GERMAN_STREET], [GERMAN_STREET]",
        ),
        ("au 12 bis, rue de l'Exemple, puis", "au [FRENCH_STREET], puis"),
        ("Account No. 00-123456 now", "Account No. [ACCOUNT] now"),
        ("SSN 078-05-1120.", "SSN [SSN]."),
        ('api_key = "0a1b2c3d4e5f"', 'api_key = "[SECRET]"'),
    ],
)
def test_redacts_pii_detected_by_keyword_or_format(text, masked):
    assert redacted(text, find_spans(text)) == masked


@pytest.mark.parametrize(
    "text",
    [
        "meet @ noon, 5 miles down the road, at 12:30:45",
        "version 1.2.3.400 of std::vector::add at https://example.org:8080/a@b",
        "IBAN GB00 WEST 1234 5698 7654 32, SSN 000-12-3456, card 4111 1111 1111 1112",
        "the secret: patience",
        "auf Platz 3 in the 2 place table, the bearer uncharacteristically",
    ],
)
def test_near_matches_are_not_flagged(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1 ", ":a", "://a:", "token=", "fax1", " Road"]
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 50_000 + ".1.1.1")
    assert time.process_time() - start_time < 5


def test_detects_pii_at_end_of_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text} ann@example.org")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    actual = find_personal_data(make_documents_df(spark, rows), redact=True).collect()
    assert_same_rows(
        [(row.doc_id, [tuple(span) for span in row.spans], row.text) for row in actual],
        [
            (
                doc_id,
                reference_pii_spans(text),
                (text or "").replace("ann@example.org", "[EMAIL]"),
            )
            for doc_id, text in rows
        ],
    )
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'FF') || ' a@b.c' AS text")
    assert find_personal_data(docs, redact=True).first().text == "\ufffd [EMAIL]"
