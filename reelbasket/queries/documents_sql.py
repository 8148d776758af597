"""DuckDB reference SQL for the document queries."""

from __future__ import annotations

from reelbasket.model.documents import CREDIT_LISTS, TITLES
from reelbasket.queries.catalog_sql import VALID_PERSON, VALID_RATING, VALID_TITLE

_PEOPLE_LISTS = ",".join(
    f"""
    coalesce((SELECT list_sort(list(DISTINCT nconst)) FROM cat_credit AS c
              WHERE c.tconst = t.tconst AND bridge = '{bridge}'), []) AS {name}"""
    for bridge, name in CREDIT_LISTS.items()
)

TITLE_DOCUMENTS = f"""
SELECT t.*,
    coalesce((SELECT list_sort(list(DISTINCT genre_name)) FROM cat_has_genre AS g
              WHERE g.tconst = t.tconst), []) AS genres, {_PEOPLE_LISTS}
FROM cat_title AS t WHERE {VALID_TITLE}
"""

PERSON_DOCUMENTS = f"SELECT * FROM cat_person WHERE {VALID_PERSON}"

RATING_DOCUMENTS = f"""
SELECT tconst, CAST(average_rating AS DOUBLE) AS average_rating, num_votes
FROM cat_rating WHERE {VALID_RATING}
"""

_NORMALIZED_LISTS = ", ".join(
    f"list_sort(list_distinct(coalesce({name}, []))) AS {name}"
    for name in TITLES.list_columns
)
_MISMATCHED_FIELDS = " || ".join(
    f"if(e.{name} IS DISTINCT FROM a.{name}, ['{name}'], [])"
    for name in sorted(TITLES.columns)
)

STALE_TITLES = f"""
SELECT coalesce(e.tconst, a.tconst) AS tconst,
       CASE WHEN a.tconst IS NULL THEN 'missing' WHEN e.tconst IS NULL THEN 'unexpected'
            ELSE 'changed' END AS finding,
       if(finding = 'changed', {_MISMATCHED_FIELDS}, []) AS fields
FROM ({TITLE_DOCUMENTS}) AS e
FULL JOIN (SELECT * REPLACE ({_NORMALIZED_LISTS}) FROM migrated_titles) AS a ON e.tconst = a.tconst
WHERE finding <> 'changed' OR len(fields) > 0
"""

UPDATED_TITLES = f"""
SELECT coalesce(e.tconst, a.tconst) AS tconst, e.* EXCLUDE (tconst),
       CASE WHEN a.tconst IS NULL THEN 'inserted' WHEN e.tconst IS NULL THEN 'deleted'
            WHEN len({_MISMATCHED_FIELDS}) > 0 THEN 'rebuilt' ELSE 'unchanged' END AS migrate_action
FROM ({TITLE_DOCUMENTS}) AS e FULL JOIN migrated_titles AS a ON e.tconst = a.tconst
"""

TITLES_JSON_ROUND_TRIP = "SELECT * FROM title_docs"

_TITLE_ENTRIES = " + ".join(
    f"len({name})" for name in ("genres", *CREDIT_LISTS.values())
)

MIGRATION_COUNTS = "UNION ALL".join(
    f"""
SELECT '{table}s' AS collection_name, (SELECT count(*) FROM cat_{table}) AS n_read,
       (SELECT count(*) FROM cat_{table}) - count(*) AS n_rejected, count(*) AS n_stored,
       CAST(coalesce(sum({entry_count_expr}), 0) AS BIGINT) AS n_entries
FROM ({documents_query})
"""
    for table, documents_query, entry_count_expr in (
        ("title", TITLE_DOCUMENTS, _TITLE_ENTRIES),
        ("person", PERSON_DOCUMENTS, "0"),
        ("rating", RATING_DOCUMENTS, "0"),
    )
)

_LIST_ENTRIES = "UNION ALL".join(f"""
SELECT tconst, '{name}' AS list_name, '{bridge}' AS bridge, unnest({name}) AS nconst FROM title_docs
""" for bridge, name in CREDIT_LISTS.items())

ORPHAN_PERSON_REFERENCES = f"""
SELECT tconst, list_name, nconst, count(*) AS n_entries
FROM ({_LIST_ENTRIES}) ANTI JOIN cat_person USING (nconst)
WHERE nconst IS NOT NULL GROUP BY ALL
"""

REFERENCED_DIRECTORS = f"""
SELECT nconst, primary_name, count(DISTINCT tconst) AS n_titles
FROM ({_LIST_ENTRIES}) JOIN cat_person USING (nconst)
WHERE list_name = 'directors' GROUP BY ALL
"""

_NAME_LISTS = ",".join(f"""
    coalesce(list_sort(list(DISTINCT primary_name) FILTER (list_name = '{role}s')), [])
        AS {role}_names""" for role in ("actor", "director", "producer", "writer"))

CREDIT_NAMES = f"""
WITH named AS (
    SELECT * FROM ({_LIST_ENTRIES}) JOIN cat_person USING (nconst) WHERE primary_name <> ''
)
SELECT tconst, {_NAME_LISTS} FROM title_docs LEFT JOIN named USING (tconst) GROUP BY tconst
"""

CREDITS_FROM_DOCUMENTS = f"""
SELECT DISTINCT tconst, nconst, bridge FROM ({_LIST_ENTRIES}) JOIN cat_person USING (nconst)
"""

FILMOGRAPHY_PAGES = """
WITH placed AS (
    SELECT nconst, bridge, primary_name, tconst,
           row_number() OVER (PARTITION BY nconst, bridge ORDER BY tconst) AS place
    FROM cat_credit JOIN cat_person USING (nconst) JOIN cat_title USING (tconst)
    WHERE NOT is_adult
)
SELECT nconst, bridge, CAST((place + 999) // 1000 AS INTEGER) AS page_number, primary_name,
       list(tconst ORDER BY tconst) AS titles
FROM placed GROUP BY ALL
"""


def _integer_check(sql_type: str, value_expr: str = "value") -> str:
    type_check = f"json_type({value_expr}) IN ('BIGINT', 'UBIGINT')"
    return f"{type_check} AND TRY_CAST({value_expr} AS {sql_type}) IS NOT NULL"


def _string_check(max_length: int) -> str:
    return f"json_type(value) = 'VARCHAR' AND length(value ->> '$') <= {max_length}"


def _array_check(element_check: str) -> str:
    invalid_elements = (
        f"[entry FOR entry IN json_extract(value, '$[*]') IF NOT ({element_check})]"
    )
    return f"json_type(value) = 'ARRAY' AND len({invalid_elements}) = 0"


_NULLABLE_INT_CHECK = f"json_type(value) = 'NULL' OR ({_integer_check('INTEGER')})"
_RATING_CHECK = """json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND TRY_CAST(value AS DOUBLE) BETWEEN 0 AND 10"""

# Each entry is (collection, field, required, predicate that the JSON ``value`` must satisfy).
_FIELD_CHECKS = (
    *(
        (name, "_id", True, _integer_check("BIGINT"))
        for name in ("titles", "persons", "ratings")
    ),
    ("titles", "primaryTitle", True, _string_check(500)),
    ("titles", "originalTitle", False, _string_check(500)),
    ("titles", "titleType", True, _string_check(50)),
    ("titles", "isAdult", True, "json_type(value) = 'BOOLEAN'"),
    *(
        ("titles", name, False, _NULLABLE_INT_CHECK)
        for name in ("startYear", "endYear")
    ),
    ("titles", "runtimeMinutes", False, _NULLABLE_INT_CHECK),
    ("titles", "genres", False, _array_check("json_type(entry) = 'VARCHAR'")),
    *(
        ("titles", name, False, _array_check(_integer_check("BIGINT", "entry")))
        for name in CREDIT_LISTS.values()
    ),
    ("persons", "primaryName", False, _string_check(255)),
    *(
        ("persons", name, False, _NULLABLE_INT_CHECK)
        for name in ("birthYear", "deathYear")
    ),
    ("ratings", "averageRating", True, _RATING_CHECK),
    (
        "ratings",
        "numVotes",
        True,
        f"{_integer_check('INTEGER')} AND TRY_CAST(value AS INTEGER) >= 0",
    ),
)

_FIELD_ERRORS = "UNION ALL".join(f"""
    SELECT feed_id, '{field}' AS fault
    FROM (SELECT feed_id, json_extract(document, '$.{field}') AS value
          FROM objects WHERE collection_name = '{collection}')
    WHERE CASE WHEN value IS NULL THEN {required} ELSE NOT ({predicate}) END
""" for collection, field, required, predicate in _FIELD_CHECKS)

VALIDATED_MESSAGES = f"""
WITH messages AS (
    SELECT DISTINCT *, coalesce(collection_name IN ('titles', 'persons', 'ratings'), false) AS known
    FROM doc_feed
), objects AS (
    SELECT feed_id, collection_name, TRY_CAST(body AS JSON) AS document FROM messages
    WHERE json_type(document) = 'OBJECT'
      AND len(json_keys(document)) = list_unique(json_keys(document))
), faults AS (
    {_FIELD_ERRORS}
    UNION ALL SELECT feed_id, '#collection' FROM messages WHERE NOT known
    UNION ALL SELECT feed_id, '#json' FROM messages ANTI JOIN objects USING (feed_id) WHERE known
), verdicts AS (
    SELECT feed_id, list(fault ORDER BY fault) AS found FROM faults GROUP BY feed_id
)
SELECT messages.*, document, found IS NULL AS is_valid, coalesce(found, []) AS faults,
       CASE WHEN found IS NULL THEN TRY_CAST(document -> '$._id' AS BIGINT) END AS document_id
FROM messages LEFT JOIN verdicts USING (feed_id) LEFT JOIN objects USING (feed_id)
"""

MESSAGE_ERRORS = f"SELECT feed_id, is_valid, faults FROM ({VALIDATED_MESSAGES})"

INSERT_OUTCOMES = f"""
WITH stored AS (
    SELECT 'titles' AS collection_name, tconst AS document_id, true AS taken FROM title_docs
    UNION ALL SELECT 'persons', nconst, true FROM cat_person
    UNION ALL SELECT 'ratings', tconst, true FROM cat_rating
)
SELECT feed_id, document_id,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN taken OR row_number() OVER arrival > 1 THEN 'duplicate'
            ELSE 'inserted' END AS outcome
FROM ({VALIDATED_MESSAGES}) LEFT JOIN stored USING (collection_name, document_id)
WINDOW arrival AS (PARTITION BY collection_name, document_id ORDER BY received_at, feed_id)
"""


def latest_versions(collection: str) -> str:
    """Build a query that selects the latest valid message for each document in a collection."""
    return f"""
SELECT * FROM ({VALIDATED_MESSAGES}) WHERE is_valid AND collection_name = '{collection}'
QUALIFY row_number() OVER (
    PARTITION BY document_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1
"""


UPSERTED_TITLES = f"""
WITH winners AS ({latest_versions("titles")})
SELECT *, CAST(NULL AS BIGINT) AS feed_id FROM title_docs
WHERE tconst NOT IN (SELECT document_id FROM winners)
UNION ALL
SELECT document_id, document ->> 'titleType', document ->> 'primaryTitle',
       document ->> 'originalTitle', CAST(document -> 'isAdult' AS BOOLEAN),
       CAST(document -> 'startYear' AS INTEGER), CAST(document -> 'endYear' AS INTEGER),
       CAST(document -> 'runtimeMinutes' AS INTEGER), CAST(document -> 'genres' AS VARCHAR[]),
       CAST(document -> 'actors' AS BIGINT[]), CAST(document -> 'directors' AS BIGINT[]),
       CAST(document -> 'producers' AS BIGINT[]), CAST(document -> 'writers' AS BIGINT[]), feed_id
FROM winners
"""

FETCHED_DOCUMENTS = f"""
WITH requests AS (
    SELECT collection_name, document_id, count(DISTINCT feed_id) AS n_requests
    FROM ({VALIDATED_MESSAGES}) WHERE is_valid GROUP BY ALL
)
SELECT requests.*, coalesce(t.tconst, p.nconst, r.tconst) IS NOT NULL AS is_found,
       t.* EXCLUDE (tconst), p.* EXCLUDE (nconst),
       CAST(r.average_rating AS DOUBLE) AS average_rating, r.num_votes
FROM requests
LEFT JOIN title_docs AS t ON t.tconst = if(collection_name = 'titles', document_id, NULL)
LEFT JOIN cat_person AS p ON p.nconst = if(collection_name = 'persons', document_id, NULL)
LEFT JOIN cat_rating AS r ON r.tconst = if(collection_name = 'ratings', document_id, NULL)
"""
