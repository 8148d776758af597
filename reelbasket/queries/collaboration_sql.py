"""Brute-force DuckDB reference SQL for the collaboration queries."""

from __future__ import annotations

from reelbasket.queries.mining_sql import itemsets

_APPEARANCES = "SELECT DISTINCT tconst, nconst FROM cat_credit"

TOP_COLLABORATORS = f"""
WITH appearances AS ({_APPEARANCES}), pairs AS (
    SELECT a.nconst, b.nconst AS partner_id, count(*) AS n_titles
    FROM appearances AS a JOIN appearances AS b USING (tconst)
    WHERE a.nconst <> b.nconst GROUP BY ALL HAVING count(*) >= 2
)
SELECT nconst, CAST(row_number() OVER best AS INTEGER) AS place, partner_id, n_titles FROM pairs
WINDOW best AS (PARTITION BY nconst ORDER BY n_titles DESC, partner_id) QUALIFY place <= 3
"""

FREQUENT_PARTNERS = f"""
WITH regulars AS (
    SELECT *, count(*) OVER (PARTITION BY nconst) AS n_own FROM ({_APPEARANCES}) QUALIFY n_own >= 5
)
SELECT a.nconst AS first_id, b.nconst AS second_id, count(*) AS n_shared,
       count(*) / (a.n_own + b.n_own - count(*)) AS jaccard
FROM regulars AS a JOIN regulars AS b USING (tconst) WHERE a.nconst < b.nconst
GROUP BY a.nconst, b.nconst, a.n_own, b.n_own HAVING 3 * count(*) >= a.n_own + b.n_own
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE passes AS (
    SELECT tconst, nconst, nconst AS label, false AS is_stable FROM ({_APPEARANCES})
    UNION ALL
    SELECT tconst, nconst, min(lowest) OVER (PARTITION BY nconst), bool_and(lowest = label) OVER ()
    FROM (SELECT *, min(label) OVER (PARTITION BY tconst) AS lowest FROM passes WHERE NOT is_stable)
)
SELECT nconst, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM (SELECT DISTINCT nconst, label FROM passes WHERE is_stable)
"""

HOPS_FROM_CENTRE = f"""
WITH RECURSIVE centre AS (
    SELECT nconst FROM cat_credit GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1
), passes AS (
    SELECT tconst, nconst, CASE WHEN nconst IN (SELECT * FROM centre) THEN 0 END AS hops,
           false AS is_stable
    FROM ({_APPEARANCES})
    UNION ALL
    SELECT tconst, nconst, coalesce(hops, min(nearest) OVER (PARTITION BY nconst) + 1),
           bool_and(hops IS NOT NULL OR nearest IS NULL) OVER ()
    FROM (SELECT *, min(hops) OVER (PARTITION BY tconst) AS nearest FROM passes WHERE NOT is_stable)
)
SELECT DISTINCT nconst, hops FROM passes WHERE is_stable
"""

DIRECTOR_PRODUCER_RULES = """
WITH counted AS (
    SELECT tconst FROM cat_credit WHERE bridge = 'directs'
    INTERSECT SELECT tconst FROM cat_credit WHERE bridge = 'produces'
), credits AS (
    SELECT *, count(*) OVER (PARTITION BY bridge, nconst) AS n_own
    FROM (SELECT DISTINCT * FROM cat_credit) JOIN counted USING (tconst)
)
SELECT d.nconst AS director_id, p.nconst AS producer_id, count(*) AS freq,
       freq / (SELECT count(*) FROM counted) AS support, freq / d.n_own AS confidence,
       freq / d.n_own * (SELECT count(*) FROM counted) / p.n_own AS lift
FROM credits AS d JOIN credits AS p USING (tconst)
WHERE d.bridge = 'directs' AND p.bridge = 'produces' AND d.nconst <> p.nconst
GROUP BY d.nconst, p.nconst, d.n_own, p.n_own HAVING freq >= 5 AND 10 * freq >= 3 * d.n_own
"""

_DIRECTED_GENRES = """
SELECT DISTINCT nconst, tconst AS basket, genre_name AS item
FROM cat_credit JOIN cat_has_genre USING (tconst) WHERE bridge = 'directs'
"""

DIRECTOR_GENRE_RULES = f"""
WITH typical AS MATERIALIZED ({itemsets(_DIRECTED_GENRES, 500, min_freq=5, segment="nconst")}),
overall AS ({itemsets(f"SELECT DISTINCT basket, item FROM ({_DIRECTED_GENRES})", 0)})
SELECT t.segment AS nconst, itemset AS genres, t.freq, t.freq / t.n AS confidence,
       t.freq / t.n * o.n / o.freq AS lift
FROM typical AS t JOIN overall AS o USING (itemset)
"""

CAREER_PROFILES = """
WITH credits AS (
    SELECT DISTINCT * FROM cat_credit SEMI JOIN cat_title USING (tconst)
    WHERE bridge IN ('acts_in', 'directs', 'produces', 'writes')
), roles AS (
    SELECT nconst, list(bridge ORDER BY n DESC, bridge) AS professions
    FROM (SELECT nconst, bridge, count(*) AS n FROM credits GROUP BY ALL) GROUP BY nconst
)
SELECT nconst, primary_name, count(tconst) AS n_titles, count(num_votes) AS n_rated,
       min(start_year) AS first_year, max(start_year) AS last_year,
       coalesce(any_value(professions), []) AS professions,
       coalesce(list(tconst ORDER BY num_votes DESC, tconst) FILTER (num_votes IS NOT NULL), [])[:4]
           AS known_for,
       sum(average_rating * num_votes) FILTER (num_votes > 0)
           / sum(num_votes) FILTER (num_votes > 0) AS weighted_rating
FROM cat_person LEFT JOIN roles USING (nconst)
LEFT JOIN (SELECT DISTINCT nconst, tconst FROM credits) USING (nconst)
LEFT JOIN cat_title USING (tconst) LEFT JOIN cat_rating USING (tconst)
GROUP BY nconst, primary_name
"""

GENRE_PATHS = """
WITH RECURSIVE debuts AS (
    SELECT nconst, genre_name, min(start_year) AS debut
    FROM cat_credit JOIN cat_title USING (tconst) JOIN cat_has_genre USING (tconst)
    WHERE start_year IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT nconst, CAST([] AS VARCHAR[]) AS genres, CAST(NULL AS INTEGER) AS reached,
           count(*) OVER () AS n_people, count(*) OVER () AS n_before, count(*) OVER () AS n_all
    FROM (SELECT DISTINCT nconst FROM debuts)
    UNION ALL
    SELECT nconst, list_append(genres, genre_name), debut,
           count(*) OVER (PARTITION BY genres, genre_name) AS n, n_people, n_all
    FROM followed JOIN debuts USING (nconst) WHERE coalesce(debut > reached, true)
    QUALIFY n >= 5 AND 100 * n >= n_all
)
SELECT DISTINCT genres, n_people, n_people / n_all AS support, n_people / n_before AS confidence
FROM followed WHERE len(genres) > 1
"""
