"""Column layouts and parsing formats for the five raw dump files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

from reelbasket.functions.cells import (
    FLAG,
    ONE_DECIMAL,
    TEXT,
    INTEGER,
    CellFormat,
    id_format,
)

TITLE_ID = id_format("tt")
PERSON_ID = id_format("nm")

# Sources for each credit table: title_principals categories and title_crew list columns.
CREDIT_CATEGORIES = {
    "acts_in": ("actor", "actress"),
    "directs": ("director",),
    "produces": ("producer",),
    "writes": ("writer",),
}
CREW_LISTS = {"directs": "directors", "writes": "writers"}


@dataclass(frozen=True)
class DumpFile:
    """A raw dump file.

    ``cells`` maps each column, in file order, to its format, or to None if not parsed directly.
    """

    name: str
    cells: Mapping[str, CellFormat | None]

    @property
    def columns(self) -> list[str]:
        return list(self.cells)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def formats(self) -> dict[str, CellFormat]:
        return {name: fmt for name, fmt in self.cells.items() if fmt is not None}

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.cells])

    @property
    def tsv_name(self) -> str:
        """The name the file is published under, such as ``title.basics.tsv``."""
        return self.name.replace("_", ".") + ".tsv"


NAME_BASICS = DumpFile(
    "name_basics",
    {
        "nconst": PERSON_ID,
        "primary_name": TEXT,
        "birth_year": INTEGER,
        "death_year": INTEGER,
        "primary_profession": None,
        "known_for_titles": None,
    },
)

TITLE_BASICS = DumpFile(
    "title_basics",
    {
        "tconst": TITLE_ID,
        "title_type": TEXT,
        "primary_title": TEXT,
        "original_title": TEXT,
        "is_adult": FLAG,
        "start_year": INTEGER,
        "end_year": INTEGER,
        "runtime_minutes": INTEGER,
        "genres": None,
    },
)

TITLE_RATINGS = DumpFile(
    "title_ratings",
    {"tconst": TITLE_ID, "average_rating": ONE_DECIMAL, "num_votes": INTEGER},
)

TITLE_CREW = DumpFile(
    "title_crew", {"tconst": TITLE_ID, "directors": None, "writers": None}
)

TITLE_PRINCIPALS = DumpFile(
    "title_principals",
    {
        "tconst": TITLE_ID,
        "ordering": None,
        "nconst": PERSON_ID,
        "category": None,
        "job": None,
        "characters": None,
    },
)

DUMP_FILES = {
    file.name: file
    for file in (NAME_BASICS, TITLE_BASICS, TITLE_RATINGS, TITLE_CREW, TITLE_PRINCIPALS)
}

# Source file for each catalogue table whose rows map one-to-one to raw rows.
ENTITY_FILES = {"person": NAME_BASICS, "title": TITLE_BASICS, "rating": TITLE_RATINGS}
