"""DuckDB reference SQL for the cleaning queries."""

from __future__ import annotations

TITLE_ID_PATTERN = "(tt)?[0-9]{1,18}"
PERSON_ID_PATTERN = "(nm)?[0-9]{1,18}"
NUMBER_PATTERN = "-?[0-9]{1,9}"
RATING_PATTERN = "-?[0-9]{1,2}([.][0-9]{1,9})?"
TEXT_PATTERN = r"[^\t\r\n]*"


def null_if_missing(column: str) -> str:
    """Build an expression that converts empty strings and the null marker to NULL."""
    return rf"nullif(nullif({column}, ''), '\N')"


def matches_or_missing(pattern: str, *columns: str) -> str:
    """Build a predicate requiring each column's value to be missing or match the pattern."""
    predicates = (
        f"coalesce(regexp_full_match({null_if_missing(column)}, '{pattern}'), true)"
        for column in columns
    )
    return " AND ".join(predicates)


def parse_if_matches(column: str, pattern: str, parse_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {parse_expr} END"


def parse_title_id(column: str = "tconst") -> str:
    return parse_if_matches(
        column, TITLE_ID_PATTERN, f"TRY_CAST(replace({column}, 'tt', '') AS BIGINT)"
    )


def parse_person_id(column: str = "nconst") -> str:
    return parse_if_matches(
        column, PERSON_ID_PATTERN, f"TRY_CAST(replace({column}, 'nm', '') AS BIGINT)"
    )


def parse_int(column: str) -> str:
    return parse_if_matches(column, NUMBER_PATTERN, f"TRY_CAST({column} AS INTEGER)")


ROUNDED_RATING = parse_if_matches(
    "average_rating",
    RATING_PATTERN,
    "round(TRY_CAST(average_rating AS DECIMAL(18, 9)), 1)",
)

REPAIRED_TITLES = """
WITH classified AS (
    SELECT *, CASE WHEN genres IS NOT NULL THEN 'intact'
                   WHEN len(string_split(primary_title, chr(9))) = 2 THEN 'repaired'
                   ELSE 'unrepairable' END AS repair_state
    FROM title_basics
)
SELECT * FROM classified WHERE repair_state <> 'repaired'
UNION ALL
SELECT tconst, title_type, split_part(primary_title, chr(9), 1),
       split_part(primary_title, chr(9), 2), original_title, is_adult, start_year, end_year,
       runtime_minutes, repair_state
FROM classified WHERE repair_state = 'repaired'
"""

PARSED_PEOPLE = f"""
SELECT {parse_person_id()} AS nconst, {null_if_missing("primary_name")} AS primary_name,
       {parse_int("birth_year")} AS birth_year, {parse_int("death_year")} AS death_year
FROM name_basics
WHERE regexp_full_match(nconst, '{PERSON_ID_PATTERN}')
  AND {matches_or_missing(NUMBER_PATTERN, "birth_year", "death_year")} AND {matches_or_missing(TEXT_PATTERN, "primary_name")}
"""

PARSED_TITLES = f"""
SELECT {parse_title_id()} AS tconst, {null_if_missing("title_type")} AS title_type,
       {null_if_missing("primary_title")} AS primary_title, {null_if_missing("original_title")} AS original_title,
       {null_if_missing("is_adult")} = '1' AS is_adult, {parse_int("start_year")} AS start_year,
       {parse_int("end_year")} AS end_year, {parse_int("runtime_minutes")} AS runtime_minutes
FROM ({REPAIRED_TITLES})
WHERE regexp_full_match(tconst, '{TITLE_ID_PATTERN}') AND {matches_or_missing("[01]", "is_adult")}
  AND {matches_or_missing(NUMBER_PATTERN, "start_year", "end_year", "runtime_minutes")}
  AND {matches_or_missing(TEXT_PATTERN, "title_type", "primary_title", "original_title")}
"""

PARSED_RATINGS = f"""
SELECT {parse_title_id()} AS tconst, TRY_CAST({ROUNDED_RATING} AS DECIMAL(3, 1)) AS average_rating,
       {parse_int("num_votes")} AS num_votes
FROM title_ratings
WHERE regexp_full_match(tconst, '{TITLE_ID_PATTERN}') AND {matches_or_missing(NUMBER_PATTERN, "num_votes")}
  AND ({null_if_missing("average_rating")} IS NULL OR abs({ROUNDED_RATING}) < 100)
"""

GENRE_ENTRIES = f"""
SELECT DISTINCT * FROM (
    SELECT {parse_title_id()} AS tconst, unnest(string_split(genres, ',')) AS genre_name
    FROM ({REPAIRED_TITLES})
)
WHERE tconst IS NOT NULL AND {null_if_missing("genre_name")} IS NOT NULL
"""

TITLE_GENRES = f"SELECT * FROM ({GENRE_ENTRIES}) WHERE {matches_or_missing(TEXT_PATTERN, 'genre_name')}"

PRINCIPAL_CREDITS = f"""
SELECT bridge, {parse_title_id()} AS tconst, {parse_person_id()} AS nconst
FROM title_principals
JOIN (VALUES ('actor', 'acts_in'), ('actress', 'acts_in'), ('director', 'directs'),
             ('producer', 'produces'), ('writer', 'writes')) AS roles(category, bridge)
USING (category)
"""

KNOWN_TITLES = (
    f"SELECT DISTINCT {parse_title_id()} AS id FROM title_basics WHERE id IS NOT NULL"
)
KNOWN_PEOPLE = (
    f"SELECT DISTINCT {parse_person_id()} AS id FROM name_basics WHERE id IS NOT NULL"
)

CREDITS_WITH_SOURCE = f"""
WITH crew AS (
    SELECT 'directs' AS bridge, tconst, unnest(string_split(directors, ',')) AS nconst
    FROM title_crew
    UNION ALL
    SELECT 'writes', tconst, unnest(string_split(writers, ',')) FROM title_crew
), mentions AS (
    SELECT *, false AS from_crew FROM ({PRINCIPAL_CREDITS})
    UNION ALL
    SELECT bridge, {parse_title_id()}, {parse_person_id()}, true FROM crew
)
SELECT bridge, tconst, nconst, bool_or(from_crew) AS in_crew,
       bool_or(NOT from_crew) AS in_principals, tconst IN ({KNOWN_TITLES}) AS title_known,
       nconst IN ({KNOWN_PEOPLE}) AS person_known
FROM mentions
WHERE tconst IS NOT NULL AND nconst IS NOT NULL
GROUP BY bridge, tconst, nconst
"""


def _credits(bridge: str) -> str:
    return f"""
SELECT tconst, nconst FROM ({CREDITS_WITH_SOURCE})
WHERE bridge = '{bridge}' AND title_known AND person_known
"""


ACTING_CREDITS = _credits("acts_in")
DIRECTOR_CREDITS = _credits("directs")
PRODUCER_CREDITS = _credits("produces")
WRITER_CREDITS = _credits("writes")

CLEANED_TABLES = {
    "person": PARSED_PEOPLE,
    "title": PARSED_TITLES,
    "rating": PARSED_RATINGS,
    "has_genre": TITLE_GENRES,
    "acts_in": ACTING_CREDITS,
    "directs": DIRECTOR_CREDITS,
    "produces": PRODUCER_CREDITS,
    "writes": WRITER_CREDITS,
}


def _file_counts(table_name: str) -> str:
    title_count_expr = "NULL" if table_name == "person" else "count(DISTINCT tconst)"
    person_count_expr = (
        "NULL"
        if table_name in ("title", "rating", "has_genre")
        else "count(DISTINCT nconst)"
    )
    return f"""
SELECT '{table_name}' AS output_name, count(*) AS n_rows, {title_count_expr} AS n_titles, {person_count_expr} AS n_people
FROM ({CLEANED_TABLES[table_name]})
"""


CLEANED_FILE_COUNTS = "UNION ALL".join(_file_counts(name) for name in CLEANED_TABLES)
