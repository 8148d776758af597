"""DuckDB reference SQL for the genre queries."""

from __future__ import annotations

from reelbasket.model.catalog import GENRES
from reelbasket.queries.mining_sql import rules_with_counts, itemsets, rules

_CATALOG_GENRES = """
SELECT DISTINCT tconst AS basket, genre_name AS item, title_type, start_year
FROM cat_has_genre JOIN cat_title USING (tconst)
"""

_CATALOG_BASKETS = f"""
SELECT basket, start_year, list(item) AS items FROM ({_CATALOG_GENRES}) GROUP BY ALL
"""

DOCUMENT_GENRES = """
SELECT DISTINCT * FROM (SELECT tconst AS basket, unnest(genres) AS item FROM title_docs)
WHERE item IS NOT NULL
"""

_CATALOG_ITEMSETS = itemsets(_CATALOG_GENRES, per_mille=10)
_DOCUMENT_ITEMSETS = itemsets(DOCUMENT_GENRES, per_mille=10)

CATALOG_GENRE_RULES = rules(_CATALOG_ITEMSETS, percent=50)
DOCUMENT_GENRE_RULES = rules(_DOCUMENT_ITEMSETS, percent=50)

MOST_FREQUENT_GENRE_SETS = f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, itemset) AS INTEGER) AS place,
       itemset, freq, freq / n AS support
FROM ({_CATALOG_ITEMSETS}) QUALIFY place <= 10
"""

STRONGEST_GENRE_RULES = f"""
SELECT CAST(row_number() OVER strongest AS INTEGER) AS place, *
FROM ({DOCUMENT_GENRE_RULES})
WINDOW strongest AS (ORDER BY confidence DESC, lift DESC, support DESC, antecedents, consequents)
QUALIFY place <= 10
"""

GENRE_RULE_METRICS = f"""
SELECT antecedents, consequents, support, confidence, lift,
       antecedent_freq / n AS antecedent_support, consequent_freq / n AS consequent_support,
       support - antecedent_support * consequent_support AS leverage,
       (1 - consequent_support) / nullif(1 - confidence, 0) AS conviction
FROM ({rules_with_counts(_CATALOG_ITEMSETS, percent=50)})
"""

APRIORI_CANDIDATES = f"""
WITH frequent AS MATERIALIZED ({_CATALOG_ITEMSETS}), baskets AS ({_CATALOG_BASKETS}),
candidates AS (
    SELECT DISTINCT [item] AS itemset FROM ({_CATALOG_GENRES})
    UNION ALL
    SELECT list_sort(smaller.itemset || single.itemset) AS larger
    FROM frequent AS smaller
    JOIN frequent AS single
        ON len(single.itemset) = 1 AND NOT list_has_any(smaller.itemset, single.itemset)
    GROUP BY larger HAVING count(*) = max(len(smaller.itemset)) + 1
)
SELECT itemset, CAST(len(itemset) AS INTEGER) AS set_size, count(basket) AS freq,
       freq / (SELECT count(*) FROM baskets) AS support,
       100 * freq >= (SELECT count(*) FROM baskets) AS is_frequent
FROM candidates LEFT JOIN baskets ON list_has_all(items, itemset) GROUP BY itemset
"""

_GENRE_FLAGS = ", ".join(
    f"bool_or(item = '{genre}') AS genre_{genre.lower().replace('-', '_')}"
    for genre in GENRES
)

ONE_HOT_GENRES = (
    f"SELECT basket AS tconst, {_GENRE_FLAGS} FROM ({_CATALOG_GENRES}) GROUP BY basket"
)

_SEGMENT_ITEMSETS = itemsets(
    f"{_CATALOG_GENRES} WHERE start_year IS NOT NULL",
    per_mille=10,
    min_freq=5,
    segment="{'title_type': title_type, 'decade': CAST(floor(start_year / 10) * 10 AS INTEGER)}",
)

SEGMENT_GENRE_RULES = f"""
SELECT segment.title_type AS title_type, segment.decade AS decade,
       antecedents, consequents, support, confidence, lift
FROM ({rules_with_counts(_SEGMENT_ITEMSETS, percent=50)})
"""

_BASELINE_RULES = rules(
    itemsets(f"{_CATALOG_GENRES} WHERE start_year < 2015", per_mille=10), percent=50
)

GENRE_RULE_DRIFT = f"""
WITH recounted AS (
    SELECT old.*, count(basket) AS n_new,
           count(*) FILTER (list_has_all(items, antecedents)) AS n_antecedent,
           count(*) FILTER (list_has_all(items, antecedents || consequents)) AS n_both
    FROM ({_BASELINE_RULES}) AS old LEFT JOIN ({_CATALOG_BASKETS}) ON start_year >= 2015
    GROUP BY ALL
)
SELECT antecedents, consequents, support, confidence, lift,
       n_both / nullif(n_new, 0) AS new_support, n_both / nullif(n_antecedent, 0) AS new_confidence
FROM recounted
"""

_LOWEST_SUPPORT_ITEMSETS = itemsets(_CATALOG_GENRES, per_mille=1, min_freq=5)

THRESHOLD_SWEEP = f"""
WITH found_sets AS MATERIALIZED ({_LOWEST_SUPPORT_ITEMSETS}),
found_rules AS MATERIALIZED ({rules_with_counts("SELECT * FROM found_sets", percent=30)})
SELECT support_per_mille, confidence_percent,
       (SELECT count(*) FROM found_sets WHERE 1000 * freq >= support_per_mille * n) AS n_itemsets,
       (SELECT count(*) FROM found_rules WHERE 1000 * freq >= support_per_mille * n
            AND 100 * freq >= confidence_percent * antecedent_freq) AS n_rules
FROM (SELECT support_per_mille, unnest([30, 50, 80]) AS confidence_percent
      FROM (SELECT unnest([1, 5, 10, 50]) AS support_per_mille))
"""

SUGGESTED_GENRES = f"""
SELECT tconst, consequents[1] AS genre_name, max(confidence) AS confidence
FROM title_docs JOIN ({CATALOG_GENRE_RULES}) ON list_has_all(genres, antecedents)
WHERE len(consequents) = 1 AND NOT list_has_any(genres, consequents)
GROUP BY ALL
"""

GENRE_SET_RATINGS = f"""
SELECT itemset, freq, count(average_rating) AS n_rated,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes,
       CAST(sum(average_rating) AS DOUBLE) / nullif(n_rated, 0) AS mean_rating,
       CAST(sum(average_rating * num_votes) AS DOUBLE) / nullif(total_votes, 0) AS weighted_rating
FROM ({_CATALOG_ITEMSETS}) JOIN ({_CATALOG_BASKETS}) ON list_has_all(items, itemset)
LEFT JOIN cat_rating ON tconst = basket
GROUP BY itemset, freq
"""
