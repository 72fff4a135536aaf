"""Date-time text repair and parsing as UTC wall time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, month and day joined by any single non-digit, optional spaces or a 'T',
# then HH:mm:ss with an optional 1-6 digit fraction; optional spaces around the whole text.
_LOOSE_DATETIME = r"^ *(\d{4})\D(\d{2})\D(\d{2})(?: *|T)(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?) *\z"
_CANONICAL_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)\z"


def repair_datetime(c: Column) -> Column:
    """Rebuild loose date-time text as ``yyyy-MM-dd HH:mm:ss[.fraction]``; other text unchanged."""
    return F.regexp_replace(c, _LOOSE_DATETIME, "$1-$2-$3 $4")


def parse_utc_timestamp(c: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as UTC wall time to a microsecond timestamp.

    Text that does not fit, or names an impossible date or time, gives NULL instead of failing.
    """
    ok = c.rlike(_CANONICAL_DATETIME)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _CANONICAL_DATETIME, i)

    seconds = part(6).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, F.lit("UTC"),
    )
    return F.when(ok & (seconds < 60), ts)


def parse_loose_timestamp(c: Column) -> Column:
    """Repair then parse: loose date-time text to a UTC timestamp, NULL when it does not fit."""
    return parse_utc_timestamp(repair_datetime(c))
