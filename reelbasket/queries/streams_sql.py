"""DuckDB reference SQL for the streaming jobs' results after all input has been processed."""

from __future__ import annotations

from reelbasket.queries.cleaning_sql import CREDITS_WITH_SOURCE
from reelbasket.queries.documents_sql import VALIDATED_MESSAGES, latest_versions

DAILY_INTAKE_COUNTS = f"""
SELECT CASE WHEN known THEN m.collection_name ELSE 'other' END AS collection_name,
       CAST(coalesce(changed_at, received_at) AS DATE) AS change_day,
       count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late
FROM ({VALIDATED_MESSAGES}) AS m GROUP BY 1, 2
"""

UPSERTED_RATINGS = f"""
WITH winners AS ({latest_versions("ratings")})
SELECT document_id AS tconst, CAST(document -> 'averageRating' AS DOUBLE) AS average_rating,
       CAST(document -> 'numVotes' AS INTEGER) AS num_votes, feed_id
FROM winners
UNION ALL
SELECT tconst, CAST(average_rating AS DOUBLE), num_votes, NULL FROM cat_rating
WHERE tconst NOT IN (SELECT document_id FROM winners)
"""

CLEANED_PRINCIPAL_CREDITS = f"""
SELECT bridge, tconst, nconst FROM ({CREDITS_WITH_SOURCE})
WHERE in_principals AND title_known AND person_known
"""

CODIRECTOR_PAIRS = """
SELECT a.nconst AS first_id, b.nconst AS second_id, count(DISTINCT tconst) AS n_titles
FROM cat_credit AS a JOIN cat_credit AS b USING (tconst, bridge)
WHERE bridge = 'directs' AND a.nconst < b.nconst GROUP BY ALL HAVING n_titles >= 2
"""
