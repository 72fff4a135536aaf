"""CSV record text, one line per row, read with Spark's own CSV parser where possible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Double-quote quoting with doubled quotes inside, as the exports write it.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_COMPLETE_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = r'(?:^|,)("(?:[^"]|"")*+"|[^,"]*+)'


def ends_in_open_quote(line: Column) -> Column:
    """True when the line ends inside a quoted cell (an unterminated quote)."""
    return F.regexp_replace(line, _COMPLETE_QUOTED, "").contains('"')


def cell_count(line: Column) -> Column:
    """Number of cells: commas outside quoted text, plus one."""
    outside = F.regexp_replace(line, _COMPLETE_QUOTED, "")
    return (F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1).cast("int")


def split_cells(line: Column) -> Column:
    """The line's cells as ``array<string>``, surrounding quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(line, F.lit(_CELL), 1)
    return F.transform(raw, lambda c: F.regexp_replace(F.regexp_replace(c, r'^"(.*)"$', "$1"), '""', '"'))


def normalize_name(c: Column) -> Column:
    """Header cell to column name: trim edge white space, lower-case, each space to ``_``."""
    return F.replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(" "), F.lit("_"))


def normalize_name_text(name: str) -> str:
    """The same rule as :func:`normalize_name`, for names known on the driver."""
    return name.strip().lower().replace(" ", "_")
