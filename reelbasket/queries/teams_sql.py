"""DuckDB SQL reference implementations of the team queries."""

from __future__ import annotations

from reelbasket.queries.mining_sql import itemsets, rules

NAMED_CREDITS = """
SELECT bridge, tconst AS basket, primary_name AS item
FROM cat_credit JOIN cat_title USING (tconst) JOIN cat_person USING (nconst)
WHERE primary_name IS NOT NULL
"""


def _catalog_memberships(bridge: str) -> str:
    return (
        f"SELECT DISTINCT basket, item FROM ({NAMED_CREDITS}) WHERE bridge = '{bridge}'"
    )


def _document_memberships(array_column: str, name_predicate: str) -> str:
    return f"""
SELECT DISTINCT tconst AS basket, primary_name AS item
FROM (SELECT tconst, unnest({array_column}) AS nconst FROM title_docs) JOIN cat_person USING (nconst)
WHERE primary_name {name_predicate}
"""


def _drop_singleton_baskets(memberships: str) -> str:
    return f"SELECT * FROM ({memberships}) QUALIFY count(*) OVER (PARTITION BY basket) >= 2"


def _filter_frequent_items(memberships: str, min_count: int = 500) -> str:
    return f"SELECT * FROM ({memberships}) QUALIFY count(*) OVER (PARTITION BY item) >= {min_count}"


def _prune_memberships(memberships: str, min_count: int = 500) -> str:
    return _drop_singleton_baskets(_filter_frequent_items(memberships, min_count))


def _prolific_itemsets(memberships: str) -> str:
    return itemsets(_prune_memberships(memberships), per_mille=1)


def _prolific_rules(memberships: str) -> str:
    return rules(_prolific_itemsets(memberships), percent=30)


def _unpruned_rules(memberships: str) -> str:
    return rules(
        itemsets(_drop_singleton_baskets(memberships), per_mille=1, min_freq=5),
        percent=30,
    )


def _as_baskets(memberships: str) -> str:
    return f"""
SELECT m.basket AS tconst, list(item ORDER BY item) AS basket FROM ({memberships}) AS m GROUP BY 1
"""


_WRITER_IDS = """
SELECT DISTINCT * FROM (SELECT tconst AS basket, unnest(writers) AS item FROM title_docs)
WHERE item IS NOT NULL
"""

CATALOG_DIRECTOR_RULES = _prolific_rules(_catalog_memberships("directs"))
CATALOG_PRODUCER_RULES = _prolific_rules(_catalog_memberships("produces"))
DOCUMENT_DIRECTOR_RULES = _prolific_rules(
    _drop_singleton_baskets(_document_memberships("directors", "IS NOT NULL"))
)
DOCUMENT_PRODUCER_RULES = _prolific_rules(_document_memberships("producers", "<> ''"))
UNPRUNED_DIRECTOR_RULES = _unpruned_rules(_catalog_memberships("directs"))
ACTOR_RULES = _unpruned_rules(_catalog_memberships("acts_in"))
WRITER_ID_RULES = _unpruned_rules(_WRITER_IDS)

PRODUCTIVE_DIRECTOR_RULES = f"""
WITH found AS MATERIALIZED ({CATALOG_DIRECTOR_RULES})
SELECT * FROM found AS rule ANTI JOIN found AS simpler
    ON simpler.consequents = rule.consequents AND simpler.confidence >= rule.confidence
    AND simpler.antecedents <> rule.antecedents
    AND list_has_all(rule.antecedents, simpler.antecedents)
WHERE rule.lift > 1 + 1e-12
"""

PRUNED_DIRECTOR_BASKETS = _as_baskets(
    _prune_memberships(_catalog_memberships("directs"))
)

DIRECTOR_TEAMS = f"""
SELECT itemset, freq, freq / n AS support FROM ({_prolific_itemsets(_catalog_memberships("directs"))})
"""

CLOSED_PRODUCER_TEAMS = f"""
WITH teams AS MATERIALIZED ({_prolific_itemsets(_catalog_memberships("produces"))})
SELECT team.itemset, team.freq, count(larger.freq) = 0 AS is_maximal
FROM teams AS team LEFT JOIN teams AS larger
    ON len(larger.itemset) > len(team.itemset) AND list_has_all(larger.itemset, team.itemset)
GROUP BY team.itemset, team.freq HAVING count(*) FILTER (larger.freq = team.freq) = 0
"""


def _prune_to_fixpoint(min_count: int) -> str:
    """Build a recursive query that repeats pruning until an iteration removes no rows."""
    return f"""
WITH RECURSIVE passes AS (
    SELECT basket, item, count(*) OVER () AS size, false AS is_stable FROM ({_catalog_memberships("directs")})
    UNION ALL
    SELECT basket, item, count(*) OVER (), count(*) OVER () = size
    FROM ({_prune_memberships("SELECT * FROM passes WHERE NOT is_stable", min_count)})
)
SELECT {min_count} AS min_count, * FROM ({_as_baskets("SELECT * FROM passes WHERE is_stable")})
"""


STABLE_DIRECTOR_BASKETS = (
    f"({_prune_to_fixpoint(5)}) UNION ALL ({_prune_to_fixpoint(500)})"
)

PRUNING_ORDER_CONFIDENCES = f"""
SELECT antecedents, consequents, with_solo.confidence AS confidence_tables,
       without_solo.confidence AS confidence_documents
FROM ({CATALOG_DIRECTOR_RULES}) AS with_solo
FULL JOIN ({_prolific_rules(_drop_singleton_baskets(_catalog_memberships("directs")))}) AS without_solo
USING (antecedents, consequents)
"""

STAGE_COUNTS = "UNION ALL".join(f"""
SELECT '{bridge}' AS bridge,
       (SELECT count(*) FROM ({NAMED_CREDITS}) AS c WHERE c.bridge = '{bridge}') AS n_fetched,
       (SELECT count(DISTINCT basket) FROM ({_catalog_memberships(bridge)})) AS n_baskets,
       (SELECT count(DISTINCT item) FROM ({_catalog_memberships(bridge)})) AS n_names,
       (SELECT count(DISTINCT item) FROM ({_filter_frequent_items(_catalog_memberships(bridge))})) AS n_frequent_names,
       (SELECT count(DISTINCT basket) FROM ({_prune_memberships(_catalog_memberships(bridge))})) AS n_pruned_baskets,
       (SELECT count(DISTINCT item) FROM ({_prune_memberships(_catalog_memberships(bridge))})) AS n_encoded_names,
       (SELECT count(*) FROM ({_prolific_itemsets(_catalog_memberships(bridge))})) AS n_itemsets,
       (SELECT count(*) FROM ({_prolific_rules(_catalog_memberships(bridge))})) AS n_rules
""" for bridge in ("directs", "produces"))

NAME_COUNTS = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY bridge, basket) AS size
    FROM (SELECT DISTINCT * FROM ({NAMED_CREDITS}))
)
SELECT bridge, item AS primary_name, count(*) AS n_baskets,
       count(*) FILTER (size >= 2) AS n_shared_baskets, count(*) >= 500 AS is_frequent
FROM sized GROUP BY bridge, item
"""

NAMESAKES = """
WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY bridge, nconst) AS n_own
    FROM cat_credit JOIN cat_person USING (nconst) WHERE primary_name IS NOT NULL
)
SELECT bridge, primary_name, count(DISTINCT nconst) AS n_people, count(DISTINCT tconst) AS n_titles,
       first(nconst ORDER BY n_own DESC, nconst) AS top_nconst, max(n_own) AS top_titles
FROM credits GROUP BY bridge, primary_name HAVING n_people >= 2
"""

ENCODED_PRODUCERS = f"""
WITH numbered AS (
    SELECT basket, dense_rank() OVER (ORDER BY item) - 1 AS position FROM ({_catalog_memberships("produces")})
)
SELECT basket AS tconst, list(position ORDER BY position) AS indices,
       (SELECT max(position) + 1 FROM numbered) AS vocabulary_size
FROM numbered GROUP BY basket
"""

DOCUMENT_PRODUCER_VECTORS = f"""
WITH vocabulary AS (
    SELECT item, row_number() OVER (ORDER BY item) - 1 AS position
    FROM (SELECT DISTINCT item FROM ({_catalog_memberships("produces")}))
), placed AS (
    SELECT basket, position, (SELECT count(*) FROM vocabulary) AS n_known
    FROM ({_document_memberships("producers", "IS NOT NULL")}) LEFT JOIN vocabulary USING (item)
)
SELECT basket AS tconst, list_sort(list(DISTINCT coalesce(position, n_known))) AS indices,
       CAST(max(n_known) + 1 AS INTEGER) AS vector_size, count(*) - count(position) AS n_unseen
FROM placed GROUP BY basket
"""
