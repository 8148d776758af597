"""DuckDB reference SQL for the catalogue queries."""

from __future__ import annotations

from pyspark.sql.types import NumericType

from reelbasket.model.catalog import BRIDGE_TABLES, PARENT_TABLES, RATING, TABLES, TITLE
from reelbasket.model.specs import Field, Table
from reelbasket.queries.audits_sql import LISTED_GENRES
from reelbasket.queries.cleaning_sql import (
    CLEANED_TABLES,
    KNOWN_TITLES,
    PARSED_RATINGS,
    PARSED_TITLES,
    CREDITS_WITH_SOURCE,
)

VALID_PERSON = "coalesce(length(primary_name), 0) <= 255"
VALID_RATING = "average_rating BETWEEN 0 AND 10 AND num_votes >= 0"
VALID_TITLE = """length(title_type) <= 50 AND length(primary_title) <= 500
    AND coalesce(length(original_title), 0) <= 500 AND is_adult IS NOT NULL"""

_UNIQUE_TITLE_FILTER = "QUALIFY count(*) OVER (PARTITION BY tconst) = 1"
_HAS_TITLE = "tconst IN (SELECT tconst FROM accepted_title)"
_HAS_PERSON = "nconst IN (SELECT nconst FROM accepted_person)"

# Filters that select each table's valid input rows, with parent tables listed first.
_ACCEPTANCE_FILTERS = {
    "genre": "",
    "person": f"QUALIFY count(*) OVER (PARTITION BY nconst) = 1 AND {VALID_PERSON}",
    "title": f"{_UNIQUE_TITLE_FILTER} AND {VALID_TITLE}",
    "rating": f"WHERE {_HAS_TITLE} {_UNIQUE_TITLE_FILTER} AND {VALID_RATING}",
    "has_genre": f"WHERE {_HAS_TITLE} AND genre_name IN (SELECT * FROM accepted_genre)",
    **dict.fromkeys(BRIDGE_TABLES, f"WHERE {_HAS_TITLE} AND {_HAS_PERSON}"),
}

_FLAT_TABLES = {
    **{
        name: f"SELECT * FROM cat_{name}"
        for name in ("title", "person", "rating", "has_genre")
    },
    **{
        name: f"SELECT tconst, nconst FROM cat_credit WHERE bridge = '{name}'"
        for name in BRIDGE_TABLES
    },
}


def _build_load_ctes(source_queries: dict[str, str]) -> str:
    """Build the ``offered_``, ``accepted_`` and ``stored_`` CTEs for every table."""
    source_queries = {"genre": LISTED_GENRES, **source_queries}
    purge_filter = (
        "WHERE tconst NOT IN (SELECT tconst FROM accepted_title WHERE is_adult)"
    )
    return ",".join(f"""
offered_{name} AS (SELECT DISTINCT * FROM ({source_queries[name]})),
accepted_{name} AS (SELECT * FROM offered_{name} {acceptance_filter}),
stored_{name} AS (SELECT * FROM accepted_{name} {"" if name in ("genre", "person") else purge_filter})
""" for name, acceptance_filter in _ACCEPTANCE_FILTERS.items())


def _row_count_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table})"


LOADED_DUMP_CTES = _build_load_ctes(CLEANED_TABLES)

LOAD_COUNTS = f"WITH {LOADED_DUMP_CTES}" + "UNION ALL".join(f"""
SELECT '{name}' AS table_name, {_row_count_sql(f"offered_{name}")} AS n_offered,
       {_row_count_sql(f"offered_{name}")} - {_row_count_sql(f"accepted_{name}")} AS n_rejected,
       {_row_count_sql(f"accepted_{name}")} - {_row_count_sql(f"stored_{name}")} AS n_purged,
       {_row_count_sql(f"stored_{name}")} AS n_stored
""" for name in _ACCEPTANCE_FILTERS)

DATABASE_LOAD_COUNTS = f"WITH {_build_load_ctes(_FLAT_TABLES)}" + "UNION ALL".join(f"""
SELECT '{name}' AS table_name, {_row_count_sql(f"offered_{name}")} AS n_offered,
       {_row_count_sql(f"offered_{name}")} - {_row_count_sql(f"accepted_{name}")} AS n_rejected,
       {_row_count_sql(f"accepted_{name}")} AS n_stored
""" for name in _ACCEPTANCE_FILTERS)


_MERGED_TITLE = f"({_HAS_TITLE} OR tconst IN (SELECT tconst FROM cat_title))"
_MERGED_PERSON = f"({_HAS_PERSON} OR nconst IN (SELECT nconst FROM cat_person))"

# Dump rows that a refresh ingests. They may also reference titles and people already stored.
_INCOMING_TABLES = {
    **{name: f"SELECT * FROM accepted_{name}" for name in PARENT_TABLES},
    "rating": f"""SELECT DISTINCT tconst FROM offered_rating
        WHERE {_MERGED_TITLE} AND {VALID_RATING}""",
    "has_genre": f"""SELECT * FROM offered_has_genre
        WHERE {_MERGED_TITLE} AND genre_name IN (SELECT * FROM accepted_genre)""",
    **{
        name: f"""SELECT * FROM ({CREDITS_WITH_SOURCE})
            WHERE bridge = '{name}' AND {_MERGED_TITLE} AND {_MERGED_PERSON}"""
        for name in BRIDGE_TABLES
    },
}


def _refresh_counts(name: str, stored_query: str) -> str:
    key = TABLES[name].key
    is_purged = "tconst IN (SELECT * FROM adult_titles)" if "tconst" in key else "false"
    is_superseded = _HAS_TITLE if len(key) > 1 else "false"
    return f"""
SELECT '{name}' AS table_name, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (NOT kept) AS n_delivered, count(*) FILTER (purged) AS n_purged,
       count(*) FILTER (NOT purged) AS n_stored
FROM (SELECT true AS kept, {is_purged} AS purged
      FROM ({stored_query}) ANTI JOIN ({_INCOMING_TABLES[name]}) USING ({", ".join(key)}) WHERE NOT {is_superseded}
      UNION ALL SELECT false, {is_purged} FROM ({_INCOMING_TABLES[name]}))
"""


REFRESH_COUNTS_BY_TABLE = f"""
WITH {LOADED_DUMP_CTES}, adult_titles AS (
    SELECT tconst FROM accepted_title WHERE is_adult
    UNION SELECT tconst FROM cat_title WHERE is_adult AND NOT {_HAS_TITLE}
)""" + "UNION ALL".join(
    _refresh_counts(*table)
    for table in {"genre": LISTED_GENRES, **_FLAT_TABLES}.items()
)


def _delete_counts(delete_conditions: dict[str, str]) -> str:
    return "UNION ALL".join(f"""
SELECT '{name}' AS table_name, count(*) AS n_before, count(*) FILTER (gone) AS n_deleted,
       count(*) FILTER (NOT gone) AS n_after
FROM (SELECT {delete_conditions.get(name, "false")} AS gone FROM ({source_query}))
""" for name, source_query in _FLAT_TABLES.items())


_ADULT_TITLE_FILTER = "tconst IN (SELECT tconst FROM cat_title WHERE is_adult)"
_UNNAMED_PERSON_FILTER = (
    "nconst IN (SELECT nconst FROM cat_person WHERE coalesce(primary_name, '') = '')"
)

ADULT_PURGE_COUNTS = _delete_counts(
    dict.fromkeys(("title", "rating", "has_genre", *BRIDGE_TABLES), _ADULT_TITLE_FILTER)
)

PERSON_AND_GENRE_DELETE_COUNTS = _delete_counts(
    {
        "has_genre": "genre_name = 'Adult'",
        **dict.fromkeys(("person", *BRIDGE_TABLES), _UNNAMED_PERSON_FILTER),
    }
)


def _merge_query(table: Table, incoming_query: str) -> str:
    is_unchanged = " AND ".join(
        f"i.{name} IS NOT DISTINCT FROM s.{name}" for name in table.columns
    )
    return f"""
WITH incoming AS ({incoming_query})
SELECT i.*, CASE WHEN s.tconst IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'
                 ELSE 'updated' END AS merge_action
FROM incoming AS i LEFT JOIN cat_{table.name} AS s ON s.tconst = i.tconst
UNION ALL
SELECT *, 'kept' FROM cat_{table.name} WHERE tconst NOT IN (SELECT tconst FROM incoming)
"""


_INCOMING_TITLES = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({PARSED_TITLES})) {_UNIQUE_TITLE_FILTER} AND {VALID_TITLE}
"""

_INCOMING_RATINGS = f"""
SELECT * FROM ({PARSED_RATINGS})
WHERE {VALID_RATING} AND tconst IN (SELECT tconst FROM cat_title UNION {KNOWN_TITLES})
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC, average_rating DESC) = 1
"""

MERGED_TITLES = (
    f"SELECT * FROM ({_merge_query(TITLE, _INCOMING_TITLES)}) WHERE NOT is_adult"
)
MERGED_RATINGS = _merge_query(RATING, _INCOMING_RATINGS)

TITLES_TSV_ROUND_TRIP = r"""
SELECT * REPLACE (nullif(title_type, '\N') AS title_type,
                  nullif(primary_title, '\N') AS primary_title,
                  nullif(original_title, '\N') AS original_title)
FROM cat_title
WHERE NOT regexp_matches(concat(title_type, primary_title, original_title), '[\t\r\n]')
"""

NAMED_CREDITS = f"""
SELECT bridge, tconst, nconst, primary_title, primary_name
FROM cat_credit JOIN cat_title USING (tconst) JOIN cat_person USING (nconst)
WHERE bridge IN {BRIDGE_TABLES} AND primary_name IS NOT NULL
"""


def _describe_column(table: Table, field: Field) -> str:
    source_query = {"genre": LISTED_GENRES, **_FLAT_TABLES}[table.name]
    varchar_fields = (f for f in table.fields if f.max_length)
    length_filter = "".join(
        f" AND coalesce(length({f.name}), 0) <= {f.max_length}" for f in varchar_fields
    )
    sql_type = (
        f"varchar({field.max_length})"
        if field.max_length
        else field.data_type.simpleString()
    )
    numeric_expr = field.name if isinstance(field.data_type, NumericType) else "NULL"
    return f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, '{sql_type}' AS declared_type,
       if('{field.name}' = 'is_adult', 'false', NULL) AS default_value,
       count(*) AS n_rows, count(*) - count({field.name}) AS n_null,
       CAST(min({numeric_expr}) AS DECIMAL(20, 1)) AS min_value,
       CAST(max({numeric_expr}) AS DECIMAL(20, 1)) AS max_value,
       count(DISTINCT {field.name}) AS n_distinct
FROM (SELECT DISTINCT * FROM ({source_query}) WHERE true{length_filter})
"""


# ``n_distinct`` is exact here but approximate in the stored statistics.
PUBLISHED_COLUMNS = "UNION ALL".join(
    _describe_column(table, field)
    for table in TABLES.values()
    for field in table.fields
)
