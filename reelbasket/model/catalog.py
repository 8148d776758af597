"""Schemas and constraints for the nine catalogue tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from reelbasket.model.specs import Field, ForeignKey, Record, Table

# Allowed genre names.
GENRES = tuple("""
    Action Adult Adventure Animation Biography Comedy Crime Documentary Drama Family Fantasy
    Film-Noir Game-Show History Horror Music Musical Mystery News Reality-TV Romance Sci-Fi Short
    Sport Talk-Show Thriller War Western
    """.split())

# Bridge tables linking titles to people, one per credit type.
BRIDGE_TABLES = ("acts_in", "directs", "produces", "writes")

_TITLE_ID = Field("tconst", LongType(), required=True)
_PERSON_ID = Field("nconst", LongType(), required=True)
_GENRE_NAME = Field("genre_name", StringType(), required=True, max_length=50)
_TITLE_FK = ForeignKey("tconst", "title")

PERSON = Table(
    "person",
    (
        _PERSON_ID,
        Field("primary_name", StringType(), max_length=255),
        Field("birth_year", IntegerType(), accepts_null=True),
        Field("death_year", IntegerType(), accepts_null=True),
    ),
    key=("nconst",),
)

TITLE = Table(
    "title",
    (
        _TITLE_ID,
        Field("title_type", StringType(), required=True, max_length=50),
        Field("primary_title", StringType(), required=True, max_length=500),
        Field("original_title", StringType(), max_length=500),
        Field("is_adult", BooleanType(), required=True, default=False),
        Field("start_year", IntegerType(), accepts_null=True),
        Field("end_year", IntegerType(), accepts_null=True),
        Field("runtime_minutes", IntegerType(), accepts_null=True),
    ),
    key=("tconst",),
)

GENRE = Table("genre", (_GENRE_NAME,), key=("genre_name",))

RATING = Table(
    "rating",
    (
        _TITLE_ID,
        Field(
            "average_rating", DecimalType(3, 1), required=True, minimum=0, maximum=10
        ),
        Field("num_votes", IntegerType(), required=True, minimum=0),
    ),
    key=("tconst",),
    foreign_keys=(_TITLE_FK,),
)

HAS_GENRE = Table(
    "has_genre",
    (_TITLE_ID, _GENRE_NAME),
    key=("tconst", "genre_name"),
    foreign_keys=(_TITLE_FK, ForeignKey("genre_name", "genre")),
)

CREDIT_TABLES = tuple(
    Table(
        table_name,
        (_TITLE_ID, _PERSON_ID),
        key=("tconst", "nconst"),
        foreign_keys=(_TITLE_FK, ForeignKey("nconst", "person")),
    )
    for table_name in BRIDGE_TABLES
)

# All tables by name, in dependency order (parents before children).
TABLES = {
    table.name: table
    for table in (PERSON, TITLE, GENRE, RATING, HAS_GENRE, *CREDIT_TABLES)
}

PARENT_TABLES = tuple(name for name, table in TABLES.items() if not table.foreign_keys)
CHILD_TABLES = tuple(name for name, table in TABLES.items() if table.foreign_keys)

# Schema for the union of the credit tables. ``bridge`` holds the source table name.
CREDIT = Record(
    "credit", (_TITLE_ID, _PERSON_ID, Field("bridge", StringType(), required=True))
)
