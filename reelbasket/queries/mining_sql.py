"""DuckDB SQL builders for frequent itemsets and association rules in the genre and team queries.

``basket_items_query`` must return distinct (``basket``, ``item``) rows. ``segment`` is a grouping
expression over its columns; each segment is mined separately. ``per_mille`` is the minimum support
in thousandths, and ``percent`` is the minimum confidence as a percentage.
"""

from __future__ import annotations


def itemsets(
    basket_items_query: str, per_mille: int, min_freq: int = 1, segment: str = "0"
) -> str:
    """Build a frequent itemset query: ``segment``, ``itemset``, ``freq`` and basket count ``n``."""
    return f"""
WITH RECURSIVE members AS (SELECT {segment} AS segment, basket, item FROM ({basket_items_query})),
totals AS (
    SELECT segment, count(DISTINCT basket) AS n,
           greatest({min_freq}, (n * {per_mille} + 999) // 1000) AS needed
    FROM members GROUP BY segment
), singles AS (
    SELECT * FROM members JOIN totals USING (segment)
    QUALIFY count(*) OVER (PARTITION BY segment, item) >= needed
), occurrences AS (
    SELECT segment, n, basket, [item] AS itemset FROM singles
    UNION ALL
    SELECT o.segment, o.n, o.basket, list_append(o.itemset, s.item)
    FROM occurrences AS o JOIN singles AS s USING (segment, basket)
    WHERE s.item > o.itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY o.segment, o.itemset, s.item) >= s.needed
)
SELECT segment, itemset, count(*) AS freq, n FROM occurrences GROUP BY ALL
"""


def rules_with_counts(itemsets_query: str, percent: int) -> str:
    """Build an association rule query over :func:`itemsets`, including ``segment`` and counts."""
    return f"""
WITH frequent AS MATERIALIZED ({itemsets_query}), splits AS MATERIALIZED (
    SELECT u.segment, u.freq, u.n, a.itemset AS antecedents, a.freq AS antecedent_freq,
           [item FOR item IN u.itemset IF NOT list_contains(a.itemset, item)] AS consequents
    FROM frequent AS u
    JOIN frequent AS a ON a.segment = u.segment AND list_has_all(u.itemset, a.itemset)
    WHERE 100 * u.freq >= {percent} * a.freq
)
SELECT s.*, c.freq AS consequent_freq, s.freq / s.n AS support,
       s.freq / antecedent_freq AS confidence, s.freq / antecedent_freq * s.n / c.freq AS lift
FROM splits AS s JOIN frequent AS c ON c.segment = s.segment AND c.itemset = s.consequents
"""


def rules(itemsets_query: str, percent: int) -> str:
    """Build a query that selects the five report columns from :func:`rules_with_counts`."""
    return f"""
SELECT antecedents, consequents, support, confidence, lift FROM ({rules_with_counts(itemsets_query, percent)})
"""
