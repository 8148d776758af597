"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds every *anchor* in a text: an at-sign, a digit, a URL scheme or a
keyword such as "IBAN". A small parser for each PII kind expands the anchor into a candidate span,
which is then validated. Text without anchors is never parsed, and no shuffle is needed.
"""

from __future__ import annotations

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial
from string import digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from reelbasket.llm.expressions import id_and_text
from reelbasket.llm.workers import Batches, map_batches, split_text_batches

# Arguments: the text, the anchor's start and end, and the earliest allowed span start.
SpanExpander = Callable[[str, int, int, int], tuple[int, int] | None]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_MAX_STREET_NAME_LENGTH = 60
_NUMBER_AND_NAME = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w.'-]*){1,3}\Z")
_GERMAN_NAME = re.compile(r"\b[A-ZÄÖÜ](?:[\w-]{2,}|\w{3,}er )\Z")
_GERMAN_NUMBER = re.compile(r" ?[0-9]{1,3}[a-z]?\b")
_FRENCH_NUMBER = re.compile(r"\b[0-9]{1,4}(?: ?(?:bis|ter))?,?\Z")
_FRENCH_NAME = re.compile(
    r"(?:de la |de l['’]|des? |du |d['’])?[A-ZÀ-Ý][\w'’-]*(?: [A-ZÀ-Ý][\w'’-]*){0,3}"
)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")


class Span(NamedTuple):
    """A detected span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Detector:
    """A detector for one PII kind. Anchors must be lowercase; matching ignores ASCII case."""

    kind: str
    anchors: Iterable[str]
    expand: SpanExpander
    is_valid: Callable[[str], bool] = bool


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` detected by :func:`find_spans`.

    If ``redact`` is set, also return the ``text`` masked by :func:`redacted`. Null and empty texts
    have no spans, null ids and duplicate rows get no special handling, and empty input produces
    empty output. Long texts are not truncated. Address matching looks back at most 60 characters
    from the street type.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    if redact:
        schema += ", text string"
    return map_batches(docs.select(id_and_text()), partial(_scan, redact), schema)


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by kind in :data:`DETECTORS` order, then by start.

    Within a kind, candidates are leftmost and do not overlap. A candidate that fails validation is
    discarded without searching it for a valid substring. Spans of different kinds may overlap.
    """
    matches, parsed_until = [], [0] * len(DETECTORS)
    for last_index, (length, detector_ids) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor = last_index + 1 - length
        for detector_id in detector_ids:
            detector = DETECTORS[detector_id]
            floor = parsed_until[detector_id]
            if anchor >= floor and (
                bounds := detector.expand(text, anchor, last_index + 1, floor)
            ):
                start, parsed_until[detector_id] = bounds
                if detector.is_valid(text[start : parsed_until[detector_id]]):
                    matches.append((detector_id, Span(detector.kind, *bounds)))
    return [span for _, span in sorted(matches)]


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _expand_around_anchor(
    left_chars: str, right_pattern: str, may_start_at_anchor: bool = False
) -> SpanExpander:
    """Build an expander that extends left over ``left_chars`` and right by ``right_pattern``."""
    match_left = re.compile(left_chars).match
    match_right = re.compile(right_pattern).match

    def expand(text: str, anchor: int, _end: int, floor: int) -> tuple[int, int] | None:
        start = anchor
        while start > floor and match_left(text, start - 1):
            start -= 1
        match = (
            match_right(text, anchor) if start < anchor or may_start_at_anchor else None
        )
        return match and (start, match.end())

    return expand


def _expand_from_anchor(pattern: str) -> SpanExpander:
    match_at = re.compile(pattern).match
    return (
        lambda text, anchor, _end, _floor: (match := match_at(text, anchor))
        and match.span()
    )


def _expand_after_keyword(
    value: str, separator: str = r"[\s.:#=]{0,4}"
) -> SpanExpander:
    """Build an expander for the ``value`` pattern after a keyword; the keyword itself is not PII."""
    match_at = re.compile(f"{separator}({value})").match
    return lambda text, _anchor, end, _floor: (
        match := match_at(text, end)
    ) and match.span(1)


def _match_english_address(
    text: str, anchor: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Match a house number and a capitalised name followed by a capitalised street type."""
    if not text[anchor + 1].isupper() or text[end : end + 1].isalnum():
        return None
    match = _NUMBER_AND_NAME.search(
        text, max(floor, anchor - _MAX_STREET_NAME_LENGTH), anchor
    )
    return match and (match.start(), end)


def _match_german_address(
    text: str, anchor: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Match a capitalised name ending in a street type, followed by a house number."""
    number = _GERMAN_NUMBER.match(text, end)
    name = number and _GERMAN_NAME.search(
        text, max(floor, anchor - _MAX_STREET_NAME_LENGTH), anchor
    )
    return name and (name.start(), number.end())


def _match_french_address(
    text: str, anchor: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Match a house number followed by a street type and a capitalised name."""
    name = _FRENCH_NAME.match(text, end)
    number = name and _FRENCH_NUMBER.search(
        text, max(floor, anchor - _MAX_STREET_NAME_LENGTH), anchor
    )
    return number and (number.start(), name.end())


def _match_iban(
    text: str, anchor: int, _end: int, floor: int
) -> tuple[int, int] | None:
    """Match from the country code before the anchor, trimming groups until the checksum passes."""
    match = _IBAN.match(text, anchor - 2) if anchor - 2 >= floor else None
    value = match[0] if match else ""
    while value and not _is_iban(value):
        value = value.rpartition(" ")[0]
    return (anchor - 2, anchor - 2 + len(value)) if value else None


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= sum(map(str.isdigit, value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, rejecting short or digit-free forms as likely code identifiers."""
    if (
        len(value) > 45
        or len(re.findall("[^:]+", value)) < 3
        or not re.search("[0-9]", value)
    ):
        return False
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card_number(value: str) -> bool:
    """Check for 16 to 19 digits with a valid Luhn checksum."""
    card_digits = [
        int(character) for character in reversed(value) if character.isdigit()
    ]
    checksum = sum(card_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[1::2]
    )
    return 16 <= len(card_digits) <= 19 and checksum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    return not re.match(r"000|666|9|...00|.....0000", re.sub("[ -]", "", value))


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
# Anchors: street types in English, German and French, and keywords that precede a value.
_STREET_TYPES = (
    "street",
    "avenue",
    "road",
    "boulevard",
    "lane",
    "drive",
    "court",
    "square",
)
_GERMAN_STREET_TYPES = ("straße", "strasse", "str.", "weg", "gasse", "allee", "platz")
_FRENCH_STREET_TYPES = (
    "rue",
    "avenue",
    "boulevard",
    "place",
    "allée",
    "chemin",
    "impasse",
    "quai",
)
_PHONE_KEYWORDS = ("tel:", "sms:", "callto:", "phone", "mobile", "fax")
_ACCOUNT_KEYWORDS = (
    "account number",
    "account no",
    "account #",
    "acct",
    "routing number",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)

DETECTORS = (
    Detector(
        "email",
        ["@"],
        _expand_around_anchor(
            _EMAIL_LOCAL_CHAR, rf"@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})+"
        ),
    ),
    Detector(
        "ip",
        [f".{n}" for n in digits],
        _expand_around_anchor("[0-9]", r"(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    Detector(
        "card", digits, _expand_from_anchor("[0-9](?:[ -]?[0-9])++"), _is_card_number
    ),
    Detector(
        "phone",
        ["+"],
        _expand_from_anchor(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(8, 15),
    ),
    Detector(
        "unicode_email",
        ["@"],
        _expand_around_anchor(r"[\w.%+-]", r"@[\w-]++(?:\.[\w-]++)+"),
        lambda value: not value.isascii(),
    ),
    Detector(
        "spelled_email",
        ["[at]", " [at]", "(at)", " (at)"],
        _expand_around_anchor(
            _EMAIL_LOCAL_CHAR,
            rf"(?i) ?.at. ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})+",
        ),
    ),
    Detector(
        "ipv6",
        [f":{character}" for character in {":", *hexdigits.lower()}],
        _expand_around_anchor(
            r"\w", r"(?::{1,2}\w++)++(?:\.[0-9]++)*+(?:::)?", may_start_at_anchor=True
        ),
        _is_ipv6,
    ),
    Detector(
        "street",
        [f" {street_type}" for street_type in _STREET_TYPES],
        _match_english_address,
    ),
    Detector("german_street", _GERMAN_STREET_TYPES, _match_german_address),
    Detector(
        "french_street",
        [f" {street_type} " for street_type in _FRENCH_STREET_TYPES],
        _match_french_address,
    ),
    Detector(
        "local_phone",
        _PHONE_KEYWORDS,
        _expand_after_keyword(r"\(?[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(7, 15),
    ),
    Detector(
        "login",
        ["://"],
        _expand_after_keyword(r"[^\s/:@]++:[^\s/@]++(?=@)", separator=""),
    ),
    Detector("iban", digits, _match_iban),
    Detector(
        "account",
        _ACCOUNT_KEYWORDS,
        _expand_after_keyword("[0-9](?:[ -]?[0-9])++"),
        _make_digit_count_validator(6, 20),
    ),
    Detector(
        "ssn",
        ["ssn", "social security number"],
        _expand_after_keyword(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        _is_social_security_number,
    ),
    Detector(
        "secret",
        _SECRET_KEYWORDS,
        _expand_after_keyword(
            r"""[^\s"',;]{8,}""", separator=r"""["']? ?[=:] ?["']?"""
        ),
        _has_letters_and_digits,
    ),
    Detector(
        "bearer",
        ["bearer"],
        _expand_after_keyword(r"[\w.~+/-]{16,}=*", separator=" +"),
        _has_letters_and_digits,
    ),
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of its detectors."""
    detector_ids_by_anchor = defaultdict(list)
    for detector_id, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            detector_ids_by_anchor[anchor].append(detector_id)
    automaton = ahocorasick.Automaton()
    for anchor, detector_ids in detector_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detector_ids))
    automaton.make_automaton()
    return automaton


def _scan(redact: bool, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        spans = [find_spans(text) for text in texts]
        columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        if redact:
            columns["text"] = pa.array(map(redacted, texts, spans), pa.string())
        yield pa.record_batch(columns)
