"""Ad-hoc SQL over the catalogue."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelbasket.model.catalog import BRIDGE_TABLES
from reelbasket.sources.tables import Tables

_ALL_CREDITS = " UNION ALL ".join(
    f"SELECT '{bridge}' AS bridge, tconst, nconst FROM {bridge}"
    for bridge in BRIDGE_TABLES
)

# All credits joined to their title and person name, excluding people with a null name.
NAMED_CREDITS = f"""
SELECT bridge, tconst, nconst, primary_title, primary_name
FROM ({_ALL_CREDITS})
JOIN title USING (tconst)
JOIN person USING (nconst)
WHERE primary_name IS NOT NULL
"""


def run_sql(
    spark: SparkSession,
    tables: Tables,
    statement: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against ``tables``, binding ``params`` to its ``:name`` markers.

    Each table that the statement mentions is registered as a temporary view of the same name.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens.intersection(tables):
        try:
            tables[name].createOrReplaceTempView(name)
        except AnalysisException as error:
            # The token may just be an alias. Spark raises later if the missing table is needed.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            spark.catalog.dropTempView(name)
    return spark.sql(statement, args=dict(params or {}))
