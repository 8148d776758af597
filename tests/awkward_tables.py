"""Generate a full set of input tables with many edge cases.

All data is synthetic, including the deliberately corrupted values and documents.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from reelbasket.model.catalog import BRIDGE_TABLES

TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "\\N",
        "\\",
        '"open',
        '""',
        "#hash",
        "a,b",
        "\x00nul\x00",
    ),
    *(
        "tab\tbed",
        "two\ttab\ts",
        "line\n",
        "re\rturn",
        "\ufeffmark",
        "next\x85\u2028line",
    ),
    *("\U0001f3ac", "\uff5e", "\u00e9", "e\u0301", "\U0001f3ac" * 50, "x" * 51),
    *("\U0001f3ac" * 255, "y" * 256, "\U0001f3ac" * 500, "z" * 501),
]
NUMBERS = [
    None,
    "",
    "\\N",
    "-5",
    "-0",
    "007",
    "+7",
    " 7",
    "7\n",
    "1e3",
    "1.0",
    "\u0663",
    "9" * 10,
]
RATINGS = [
    None,
    "",
    "\\N",
    "10.04",
    "10.05",
    "-0.04",
    "-0.05",
    "99.94",
    "99.95",
    "7.",
    ".5",
    "NaN",
]
GENRES = [
    *"Drama Comedy Sci-Fi Adult drama Opera".split(),
    "",
    " War",
    "\U0001f3ac",
    "\uff5e",
]
CATEGORIES = [
    *"actor actress director writer producer self Actor".split(),
    "writer ",
    None,
]

N_TITLES = 1_200
N_PEOPLE = 400
# Five or more large crews would make their shared cast a frequent itemset with millions of rules.
LARGE_CREW_TITLES = (7, 307, 607, 907)
# The first few people are credited on most titles. Two share a name, and the names sort differently
# by code point than by UTF-16 code unit.
FREQUENT_CREW_NAMES = ["\U0001f3ac", "\uff5e", "", "Twin", "Twin", None]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = _make_dump(rng) | _make_catalog(rng)
    tables |= {"title_docs": _make_documents(rng), "doc_feed": _make_feed(rng)}
    return tables | {"migrated_titles": _make_previous_migration(tables)}


def _maybe_edge_case(rng: Random, edge_cases: list, default: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.04 else default


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 20)


def _make_name(rng: Random, person_id: int) -> str | None:
    if person_id < len(FREQUENT_CREW_NAMES):
        return FREQUENT_CREW_NAMES[person_id]
    return (
        rng.choice([*TEXTS, None])
        if rng.random() < 0.2
        else f"Person {person_id % 300}"
    )


def _make_crew(rng: Random, title_id: int) -> list[int]:
    """Sample frequent crew plus a small cluster; some titles get one id, none, or many including unknown ids."""
    if title_id in LARGE_CREW_TITLES:
        return rng.sample(range(N_PEOPLE + 20), 130)
    if title_id % 12 == 0:
        return [rng.randrange(3)] * rng.randrange(2)
    cluster_start = 10 + title_id % 60 * 5
    frequent_crew = [
        person_id
        for person_id in range(len(FREQUENT_CREW_NAMES))
        if rng.random() < 0.8 - person_id / 9
    ]
    return frequent_crew + [
        person_id
        for person_id in range(cluster_start, cluster_start + 3)
        if rng.random() < 0.4
    ]


def _make_genres(rng: Random) -> list[str]:
    correlated_genres = rng.choice([[], GENRES[:1], GENRES[:3], GENRES[-2:]])
    return correlated_genres + rng.sample(GENRES, rng.randrange(2))


def _make_dump(rng: Random) -> dict[str, list[tuple]]:
    def make_raw_id(prefix: str, number: int) -> str:
        canonical_id = f"{prefix}{number:07d}"
        variant_ids = [str(number), f"{prefix}{number:018d}", f"{prefix}{number + 1}"]
        malformed_ids = [
            f"{canonical_id}\n",
            canonical_id.upper(),
            prefix,
            "\\N",
            f"{prefix}{number:019d}",
        ]
        return _maybe_edge_case(
            rng, [*variant_ids, *malformed_ids, prefix + "9" * 18], canonical_id
        )

    def make_basics_row(title_id: int) -> tuple:
        texts = [
            _maybe_edge_case(rng, [*TEXTS, None], default)
            for default in ("movie", f"T{title_id}", "Other")
        ]
        numbers = [
            _maybe_edge_case(rng, NUMBERS, default) for default in ("1999", "\\N", "90")
        ]
        adult_flag = _maybe_edge_case(rng, ["1", "1", "2", "true", None, "\\N"], "0")
        genre_edge_cases = [None, "\\N", "Drama,,\\N,Drama", "A\tB,War"]
        genres = _maybe_edge_case(rng, genre_edge_cases, ",".join(_make_genres(rng)))
        row = (make_raw_id("tt", title_id), *texts, adult_flag, *numbers, genres)
        return _maybe_edge_case(
            rng, [(*row[:2], f"{row[2]}\t{row[3]}", *row[4:], None)], row
        )

    def make_crew_field(title_id: int) -> str | None:
        joined_ids = ",".join(
            make_raw_id("nm", person_id) for person_id in _make_crew(rng, title_id)
        )
        return _maybe_edge_case(
            rng, [None, "\\N", f"{joined_ids},, nm0000001,\\N"], joined_ids
        )

    def make_person_row(person_id: int) -> tuple:
        if person_id < len(FREQUENT_CREW_NAMES):
            return (
                f"nm{person_id}",
                FREQUENT_CREW_NAMES[person_id],
                None,
                None,
                None,
                None,
            )
        years = (
            _maybe_edge_case(rng, NUMBERS, "1950"),
            _maybe_edge_case(rng, NUMBERS, "\\N"),
        )
        return (
            make_raw_id("nm", person_id),
            _make_name(rng, person_id),
            *years,
            rng.choice(TEXTS),
            None,
        )

    title_ids = range(N_TITLES + 20)
    tables = {
        "name_basics": [make_person_row(person_id) for person_id in range(N_PEOPLE)],
        "title_basics": [make_basics_row(title_id) for title_id in range(N_TITLES)],
        "title_ratings": [
            (
                make_raw_id("tt", rng.choice(title_ids)),
                rating,
                rng.choice(["5", "6"] * 9 + NUMBERS),
            )
            for rating in (RATINGS + ["0", "10", "7.25", "7.249999999"] * 4) * 20
        ],
        "title_crew": [
            (
                make_raw_id("tt", title_id),
                make_crew_field(title_id),
                make_crew_field(title_id),
            )
            for title_id in title_ids
        ],
        "title_principals": [
            (
                make_raw_id("tt", title_id),
                "1",
                _maybe_edge_case(rng, [None], make_raw_id("nm", person_id)),
                category,
                None,
                "",
            )
            for title_id in title_ids
            for category in ("producer", rng.choice(CATEGORIES))
            for person_id in _make_crew(rng, title_id)
        ],
    }
    return {name: _with_duplicates(rng, rows) for name, rows in tables.items()}


def _make_title(rng: Random, tconst: int) -> tuple:
    texts = [
        _maybe_edge_case(rng, TEXTS, default)
        for default in (rng.choice(["movie", "short"]), "Title")
    ]
    year = rng.choice([None, -5, 0, 2009, 2014, 2015, 2020])
    runtime = rng.choice([None, -1, 0, 90, 2**31 - 1])
    return (
        tconst,
        *texts,
        _maybe_edge_case(rng, TEXTS, None),
        rng.random() < 0.05,
        year,
        None,
        runtime,
    )


def _make_catalog(rng: Random) -> dict[str, list[tuple]]:
    stored_ids = [*range(N_TITLES), -5, 2**63 - 1, -(2**63)]
    referenced_ids = [*stored_ids, *range(N_TITLES, N_TITLES + 20)]
    credits = [
        (title_id, person_id, bridge)
        for title_id in referenced_ids
        for bridge in (*BRIDGE_TABLES, *_maybe_edge_case(rng, [["Directs"], [""]], []))
        for person_id in _make_crew(rng, title_id)
    ]
    path_from_frequent_crew = [(5_000, 0), (5_000, -1), (5_001, -1), (5_001, -2)]
    disconnected_credits = [(5_002, 2**63 - 1), (5_003, -(2**63)), (5_003, -9)]
    credits += [
        (*credit, "acts_in")
        for credit in path_from_frequent_crew + disconnected_credits
    ]
    ratings = ["0.0", "10.0", "10.1", "-0.1", "6.7", "8.2"]
    return {
        "cat_title": [_make_title(rng, tconst) for tconst in stored_ids],
        "cat_person": [
            (person_id, _make_name(rng, person_id), None, -1)
            for person_id in range(N_PEOPLE)
        ],
        "cat_rating": [
            (title_id, Decimal(rng.choice(ratings)), rng.choice([0, 3, -1, 2**31 - 1]))
            for title_id in referenced_ids[::3]
        ],
        "cat_has_genre": [
            (title_id, genre)
            for title_id in referenced_ids
            for genre in _make_genres(rng)
        ],
        "cat_credit": _with_duplicates(rng, credits),
    }


def _make_documents(rng: Random) -> list[tuple]:
    def perturb_array(entries: list) -> list | None:
        return _maybe_edge_case(
            rng, [None, [], [None], [None, *entries, *entries]], entries[::-1]
        )

    def make_document(title_id: int) -> tuple:
        crew_arrays = (perturb_array(_make_crew(rng, title_id)) for _ in BRIDGE_TABLES)
        return (
            *_make_title(rng, title_id),
            perturb_array(_make_genres(rng)),
            *crew_arrays,
        )

    return [make_document(title_id) for title_id in range(N_TITLES)]


def _make_previous_migration(tables: dict[str, list[tuple]]) -> list[tuple]:
    """Build migrated titles that cycle through four cases: mismatched, missing, matching, reversed arrays."""
    array_values = defaultdict(set)
    genres = [(*row, "genres") for row in tables["cat_has_genre"]]
    array_fields = ("genres", *BRIDGE_TABLES)
    for title_id, value, field in tables["cat_credit"] + genres:
        array_values[title_id, field].add(value)
    return tables["title_docs"][::4] + [
        (
            *row,
            *(
                sorted(array_values[row[0], field], reverse=row[0] % 2 == 1)
                for field in array_fields
            ),
        )
        for row in tables["cat_title"]
        if row[0] % 4 > 1
    ]


def _make_feed(rng: Random) -> list[tuple]:
    valid_payloads = {
        "titles": {
            "primaryTitle": "New",
            "originalTitle": "Neu",
            "titleType": "short",
            "isAdult": True,
            "startYear": 2001,
            "genres": ["War", "Drama", "War"],
            "actors": [2**40, 1],
        },
        "persons": {"primaryName": "Newcomer", "birthYear": None},
        "ratings": {"averageRating": 7.25, "numVotes": 4},
    }
    edge_cases = [
        None,
        True,
        -1,
        0,
        10,
        10.5,
        5.0,
        2**31,
        2**63,
        "7",
        [],
        [None],
        [1.0],
        [[1]],
        {},
    ]
    start = datetime(2026, 3, 7, 23)

    def make_message(feed_id: int) -> tuple:
        collection = rng.choice(list(valid_payloads))
        document = {
            "_id": rng.choice([0, 3, 3, 9_000, 9_001, feed_id, 2**62]),
            **valid_payloads[collection],
        }
        changed_field = rng.choice([*document, "extra"])
        if rng.random() < 0.4:
            document[changed_field] = rng.choice(edge_cases + TEXTS)
        elif rng.random() < 0.2:
            document.pop(changed_field, None)
        body = json.dumps(
            document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        malformed_bodies = [
            None,
            "",
            "null",
            f"[{body}]",
            body[:-1],
            body + body,
            body[:-1] + ',"_id":1}',
        ]
        changed_at = start + timedelta(hours=rng.randrange(4))
        received_at = changed_at + timedelta(
            hours=24, microseconds=rng.randrange(-1, 2)
        )
        return (
            feed_id,
            _maybe_edge_case(rng, [None, "Titles", "other", "quarantine"], collection),
            _maybe_edge_case(rng, [None], changed_at),
            received_at,
            rng.choice(malformed_bodies) if rng.random() < 0.1 else body,
        )

    return _with_duplicates(rng, [make_message(feed_id) for feed_id in range(-5, 900)])
