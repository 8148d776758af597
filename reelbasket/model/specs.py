"""Dataclasses for declaring the schemas and constraints of tables and collections."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A typed column and its constraints. Bounds are inclusive.

    ``accepts_null`` applies only to raw JSON, where an explicit null differs from a missing field.
    ``default`` is used when the column is missing from the input entirely.
    """

    name: str
    data_type: DataType
    required: bool = False
    accepts_null: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    default: Any = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to the column of the same name in ``parent``, with cascading deletes."""

    column: str
    parent: str


@dataclass(frozen=True)
class Record:
    """A named list of fields."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


@dataclass(frozen=True)
class Table(Record):
    """A relational table with its primary and foreign keys."""

    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()


@dataclass(frozen=True)
class Collection(Record):
    """A document collection. Its first field is stored as ``_id``, the others in camel case."""

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def list_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if isinstance(field.data_type, ArrayType)
        ]

    @property
    def stored_names(self) -> dict[str, str]:
        """Mapping from column name to document field name, in field order."""
        return {
            name: "_id" if name == self.id_column else camel_case(name)
            for name in self.columns
        }

    @property
    def stored_schema(self) -> StructType:
        names = self.stored_names
        return StructType(
            [StructField(names[f.name], f.data_type) for f in self.fields]
        )


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
