"""Money text such as ``'-$1,234.50'`` to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,6)"

# Optional '-', optional '$', digits (plain, or grouped by ',' in threes), optional '.' and up to six digits that count.
_AMOUNT = r"^(-?)\$?((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d{1,6}0*)?)\z"


def trim_space(c: Column) -> Column:
    """Remove edge white space (any Unicode white space, not only U+0020)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def amount_value(c: Column) -> Column:
    """Exact ``decimal(38,6)`` value of amount text; NULL when the text is not an amount."""
    t = trim_space(c)
    number = F.concat(F.regexp_extract(t, _AMOUNT, 1),
                      F.regexp_replace(F.regexp_extract(t, _AMOUNT, 2), ",", ""))
    return F.when(t.rlike(_AMOUNT), number.try_cast(AMOUNT_TYPE))
