"""Parse typed values from the text cells of a data dump. Whitespace is never trimmed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null, an empty string or the null marker."""
    return cell.isNull() | cell.isin("", NULL_MARKER)


def nullify_missing(cell: Column) -> Column:
    """Replace missing values with null. Strings such as ``NA`` are not treated as missing."""
    return F.when(~is_missing(cell), cell)


def split_list(cell: Column) -> Column:
    """Split a comma-separated list, keeping empty entries."""
    return F.split(cell, ",")


@dataclass(frozen=True)
class CellFormat:
    """A regex that must match the entire cell, and a converter for matching cells."""

    pattern: str
    convert: Callable[[Column], Column]
    may_be_missing: bool = True

    def matches(self, cell: Column) -> Column:
        # ``$`` would also accept a trailing line break.
        return cell.rlike(rf"\A(?:{self.pattern})\z")

    def is_malformed(self, cell: Column) -> Column:
        if self.may_be_missing:
            return ~is_missing(cell) & ~self.matches(cell)
        return cell.isNull() | ~self.matches(cell)

    def parse(self, cell: Column) -> Column:
        """Return the typed value, or null if the cell is missing or malformed."""
        return F.when(~is_missing(cell) & self.matches(cell), self.convert(cell))


def id_format(prefix: str) -> CellFormat:
    """Build a format for ids of up to 18 digits. Parsing strips any prefix and leading zeros."""
    return CellFormat(
        f"(?:{prefix})?[0-9]{{1,18}}",
        lambda cell: F.substring_index(cell, prefix, -1).try_cast("long"),
        may_be_missing=False,
    )


TEXT = CellFormat(r"[^\t\r\n]*", lambda cell: cell)
FLAG = CellFormat("[01]", lambda cell: cell == "1")
INTEGER = CellFormat("-?[0-9]{1,9}", lambda cell: cell.try_cast("int"))
ONE_DECIMAL = CellFormat(
    "-?[0-9]{1,2}(?:[.][0-9]{1,9})?",
    lambda cell: F.round(cell.try_cast("decimal(11,9)"), 1),
)
