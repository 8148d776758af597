"""DuckDB reference SQL for the end-to-end pipelines.

Reuses the downstream phases' SQL, with their input tables defined as CTEs over the loaded dump.
"""

from __future__ import annotations

from reelbasket.model.catalog import BRIDGE_TABLES
from reelbasket.queries import genres_sql, teams_sql
from reelbasket.queries.catalog_sql import LOADED_DUMP_CTES
from reelbasket.queries.documents_sql import TITLE_DOCUMENTS

_STORED_CREDITS = " UNION ALL ".join(
    f"SELECT *, '{bridge}' AS bridge FROM stored_{bridge}" for bridge in BRIDGE_TABLES
)

_PHASES = f"""
WITH {LOADED_DUMP_CTES},
cat_title AS MATERIALIZED (SELECT * FROM stored_title),
cat_person AS MATERIALIZED (SELECT * FROM stored_person),
cat_has_genre AS MATERIALIZED (SELECT * FROM stored_has_genre),
cat_credit AS MATERIALIZED ({_STORED_CREDITS}),
title_docs AS MATERIALIZED ({TITLE_DOCUMENTS})
"""

DOCUMENTS_FROM_DUMP = f"{_PHASES} SELECT * FROM title_docs"

RULES_FROM_DUMP = _PHASES + " UNION ALL ".join(
    f"SELECT '{job_name}' AS job_name, * FROM ({rules_query})"
    for job_name, rules_query in (
        ("genre_rules_tables", genres_sql.CATALOG_GENRE_RULES),
        ("director_rules_tables", teams_sql.CATALOG_DIRECTOR_RULES),
        ("producer_rules_tables", teams_sql.CATALOG_PRODUCER_RULES),
        ("genre_rules_documents", genres_sql.DOCUMENT_GENRE_RULES),
        ("director_rules_documents", teams_sql.DOCUMENT_DIRECTOR_RULES),
        ("producer_rules_documents", teams_sql.DOCUMENT_PRODUCER_RULES),
    )
)
