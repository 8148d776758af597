"""Tables registered in Spark's session catalog, which SQL can query and append to by name.

These are external tables over Parquet directories, so replacing or dropping one deletes no files.
Spark enforces string lengths and defaults on every insert, but not keys or other constraints.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from reelbasket.model.specs import Field, Table
from reelbasket.operators.frames import literal_frame
from reelbasket.sources import files

_OWNER_PROPERTY = "reelbasket.table"
_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, declared_type string, default_value string, "
    "n_rows long, n_null long, min_value decimal(20,1), max_value decimal(20,1), n_distinct long"
)


class UnownedTableError(RuntimeError):
    """Raised when a name is in use by a table or view that this library did not create."""


@dataclass(frozen=True)
class NamedTables:
    """Manage the catalog tables in one ``database``."""

    spark: SparkSession
    database: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and _: {self.database!r}."
            )

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def refuse_foreign(self, tables: Iterable[str]) -> None:
        """Raise :class:`UnownedTableError` if any table exists but is not owned by this library."""
        for table in tables:
            if self.spark.catalog.tableExists(self.name(table)):
                details = self._details(table)
                has_owner_property = _OWNER_PROPERTY in details.get(
                    "table_properties", {}
                )
                if not has_owner_property or details["type"] != "EXTERNAL":
                    raise UnownedTableError(
                        f"{self.database}.{table} belongs to someone else."
                    )

    def declare(self, table: Table, path: str) -> None:
        """Create or replace an external table over the Parquet directory at ``path``."""
        self.refuse_foreign([table.name])
        name = self.name(table.name)
        columns_ddl = ", ".join(map(_column_definition, table.fields))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING PARQUET LOCATION :path "
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{table.name}')",
            args={"path": files.qualify_path(self.spark, path)},
        )

    def analyze(self, table: str) -> None:
        """Compute and store table and column statistics. An insert invalidates them."""
        self.spark.sql(
            f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def describe(self, tables: Iterable[str]) -> DataFrame:
        """Return each column's definition and statistics from the catalog, without scanning data.

        Only numeric columns have a min and max, and ``n_distinct`` is approximate. Missing
        statistics are null.
        """
        columns = [
            column for table in tables for column in self._describe_columns(table)
        ]
        return literal_frame(self.spark, columns, _DESCRIPTION_SCHEMA)

    def _describe_columns(self, table: str) -> Iterator[dict[str, Any]]:
        n_rows = self._details(table).get("statistics", {}).get("num_rows")
        for field in self.spark.table(self.name(table)).schema:
            describe_df = self.spark.sql(
                f"DESCRIBE EXTENDED {self.name(table)} `{field.name}`"
            )
            column_info = {
                name: value for name, value in describe_df.collect() if value != "NULL"
            }
            numeric_stats = (
                column_info if isinstance(field.dataType, NumericType) else {}
            )
            counts = {
                name: int(value)
                for name, value in column_info.items()
                if value.isdigit()
            }
            yield {
                "table_name": table,
                "column_name": field.name,
                "declared_type": column_info["data_type"],
                "default_value": column_info.get("default"),
                "n_rows": n_rows,
                "n_null": counts.get("num_nulls"),
                "min_value": numeric_stats.get("min"),
                "max_value": numeric_stats.get("max"),
                "n_distinct": counts.get("distinct_count"),
            }

    def _details(self, table: str) -> dict[str, Any]:
        describe_df = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)} AS JSON")
        return json.loads(describe_df.first()[0])


def _column_definition(field: Field) -> str:
    sql_type = (
        f"VARCHAR({field.max_length})"
        if field.max_length
        else field.data_type.simpleString()
    )
    default_clause = (
        "" if field.default is None else f" DEFAULT {json.dumps(field.default)}"
    )
    return f"`{field.name}` {sql_type}{default_clause}"
