"""DuckDB reference SQL for the dump audits."""

from __future__ import annotations

from reelbasket.model.catalog import BRIDGE_TABLES, GENRES
from reelbasket.model.dump import DUMP_FILES
from reelbasket.queries.cleaning_sql import (
    GENRE_ENTRIES,
    KNOWN_TITLES,
    PRINCIPAL_CREDITS,
    NUMBER_PATTERN,
    PERSON_ID_PATTERN,
    RATING_PATTERN,
    REPAIRED_TITLES,
    ROUNDED_RATING,
    CREDITS_WITH_SOURCE,
    TITLE_ID_PATTERN,
    parse_int,
    parse_person_id,
    null_if_missing,
    parse_title_id,
)

COLUMN_PROFILE = "UNION ALL".join(rf"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) - count({column}) AS n_null, count(*) FILTER ({column} = '\N') AS n_marker,
       count(*) FILTER ({column} = '') AS n_empty, count(DISTINCT {null_if_missing(column)}) AS n_distinct,
       CAST(max(length({null_if_missing(column)})) AS INTEGER) AS max_length
FROM {table}
""" for table, file in DUMP_FILES.items() for column in file.columns)

VALUE_DOMAINS = rf"""
WITH titles AS ({REPAIRED_TITLES}), cells AS (
    SELECT 'is_adult' AS column_name, is_adult AS cell FROM titles
    UNION ALL SELECT 'title_type', title_type FROM titles
    UNION ALL SELECT 'category', category FROM title_principals
)
SELECT column_name, coalesce(nullif(cell, ''), '\N') AS cell_value, count(*) AS n_rows
FROM cells GROUP BY ALL
"""

LISTED_GENRES = f"SELECT unnest({list(GENRES)}) AS genre_name"

GENRE_USAGE = f"""
SELECT genre_name, count(listed.genre_name) > 0 AS is_listed, count(tconst) AS n_titles
FROM ({GENRE_ENTRIES}) AS used FULL JOIN ({LISTED_GENRES}) AS listed USING (genre_name)
GROUP BY 1
"""

CREDIT_LOSSES = f"""
SELECT bridge, count(*) FILTER (in_crew) AS n_crew, count(*) FILTER (in_principals) AS n_principals,
       count(tconst) AS n_before, count(*) FILTER (NOT title_known) AS n_unknown_title,
       count(*) FILTER (NOT person_known) AS n_unknown_person,
       count(*) FILTER (title_known AND person_known) AS n_after
FROM (SELECT unnest({list(BRIDGE_TABLES)}) AS bridge) LEFT JOIN ({CREDITS_WITH_SOURCE}) USING (bridge)
GROUP BY bridge
"""

KEY_VIOLATIONS = f"""
WITH parts AS (
    SELECT 'person' AS table_name, [{parse_person_id()}] AS ids FROM name_basics
    UNION ALL SELECT 'title', [{parse_title_id()}] FROM title_basics
    UNION ALL SELECT 'rating', [{parse_title_id()}] FROM title_ratings
    UNION ALL
    SELECT bridge, [tconst, nconst] FROM ({PRINCIPAL_CREDITS}) WHERE bridge IN ('acts_in', 'produces')
), spelled AS (
    SELECT table_name,
           array_to_string([coalesce(CAST(id AS VARCHAR), '?') FOR id IN ids], ':') AS key_text
    FROM parts
)
SELECT table_name, key_text, count(*) AS n_rows FROM spelled
GROUP BY table_name, key_text HAVING count(*) > 1 OR contains(key_text, '?')
"""

_ALIGNED_SOURCES = {
    "name_basics": "name_basics",
    "title_basics": f"({REPAIRED_TITLES})",
    "title_ratings": "title_ratings",
}

_CELL_PATTERNS = (
    ("name_basics", "nconst", PERSON_ID_PATTERN),
    ("name_basics", "birth_year", NUMBER_PATTERN),
    ("name_basics", "death_year", NUMBER_PATTERN),
    ("title_basics", "tconst", TITLE_ID_PATTERN),
    ("title_basics", "is_adult", "[01]"),
    ("title_basics", "start_year", NUMBER_PATTERN),
    ("title_basics", "end_year", NUMBER_PATTERN),
    ("title_basics", "runtime_minutes", NUMBER_PATTERN),
    ("title_ratings", "tconst", TITLE_ID_PATTERN),
    ("title_ratings", "average_rating", RATING_PATTERN),
    ("title_ratings", "num_votes", NUMBER_PATTERN),
)

MALFORMED_CELLS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS cell_value,
       count(*) AS n_rows
FROM {_ALIGNED_SOURCES[table]}
WHERE NOT regexp_full_match({column if column.endswith("const") else null_if_missing(column)}, '{pattern}')
GROUP BY {column}
""" for table, column, pattern in _CELL_PATTERNS)

_COLUMN_RULES = (
    ("name_basics", "primary_name", "max_length", "length(primary_name) > 255"),
    (
        "title_basics",
        "title_type",
        "not_null",
        f"{null_if_missing('title_type')} IS NULL",
    ),
    ("title_basics", "title_type", "max_length", "length(title_type) > 50"),
    (
        "title_basics",
        "primary_title",
        "not_null",
        f"{null_if_missing('primary_title')} IS NULL",
    ),
    ("title_basics", "primary_title", "max_length", "length(primary_title) > 500"),
    ("title_basics", "original_title", "max_length", "length(original_title) > 500"),
    ("title_basics", "is_adult", "not_null", f"{null_if_missing('is_adult')} IS NULL"),
    (
        "title_ratings",
        "average_rating",
        "not_null",
        f"{null_if_missing('average_rating')} IS NULL",
    ),
    (
        "title_ratings",
        "average_rating",
        "range",
        f"{ROUNDED_RATING} NOT BETWEEN 0 AND 10",
    ),
    (
        "title_ratings",
        "num_votes",
        "not_null",
        f"{null_if_missing('num_votes')} IS NULL",
    ),
    ("title_ratings", "num_votes", "range", f"{parse_int('num_votes')} < 0"),
)

RULE_VIOLATIONS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, {DUMP_FILES[table].id_column} AS raw_id,
       '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS n_rows
FROM {_ALIGNED_SOURCES[table]} WHERE {violation_filter} GROUP BY raw_id
""" for table, column, rule, violation_filter in _COLUMN_RULES)

DANGLING_REFERENCES = f"""
WITH credits AS ({CREDITS_WITH_SOURCE}), dangling AS (
    SELECT bridge AS child_table, 'title' AS parent_table, tconst AS missing_id
    FROM credits WHERE NOT title_known
    UNION ALL
    SELECT bridge, 'person', nconst FROM credits WHERE NOT person_known
    UNION ALL
    SELECT 'rating', 'title', id FROM (SELECT DISTINCT {parse_title_id()} AS id FROM title_ratings)
    WHERE id IS NOT NULL AND id NOT IN ({KNOWN_TITLES})
)
SELECT *, count(*) AS n_children FROM dangling GROUP BY ALL
"""
