"""Operators over nested record text: parse, unwrap, rename and unify keys, explode, flatten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatbed.functions import literal as L

# A transaction date key: 'transaction' then only letters, spaces or underscores, any case.
DATE_KEY_PATTERN = r"(?i)^transaction[a-z_ ]*\z"
PARTY_FIELDS = ("t", "from", "to")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_to_json(df: DataFrame, col: str, name: str = "json") -> DataFrame:
    """Add strict compact JSON for the literal text in ``col``; NULL when it does not parse."""
    return df.withColumn(name, L.literal_to_json(col))


def quote_bare_codes(df: DataFrame, col: str) -> DataFrame:
    """Quote bare digit or digit-hyphen codes outside quoted text in ``col``."""
    return df.withColumn(col, L.quote_bare_codes(col))


def record_fields(record: Column, schema: StructType) -> Column:
    """A struct of ``schema``'s fields read from a parsed record; never NULL itself."""
    return F.struct(*[record[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def parse_record(df: DataFrame, col: str, schema: StructType, wrapper: str | None = None,
                 renames: Mapping[str, str] | None = None, name: str | None = None) -> DataFrame:
    """Parse literal record text in ``col`` to a struct of ``schema``.

    An optional envelope key is removed first and keys may be renamed. Missing keys give NULL,
    extra keys are ignored, unparseable text gives a struct of NULLs and keeps the row.
    """
    record = L.parse_literal_record(col)
    if wrapper:
        record = L.unwrap_record(record, wrapper, col)[1]
    if renames:
        record = L.rename_record_keys(record, renames)
    return df.withColumn(name or col, record_fields(record, schema))


def unwrap_envelope(df: DataFrame, col: str, key: str) -> DataFrame:
    """Report, per row, whether ``col`` is an envelope ``{key: {...}}`` and the inner keys.

    Adds ``wrapped`` (NULL when the text does not parse) and ``inner_keys``, the keys of the
    inner record sorted by code point.
    """
    record = L.parse_literal_record(col)
    wrapped, inner = L.unwrap_record(record, key, col)
    return df.withColumns({"wrapped": wrapped, "inner_keys": F.array_sort(F.map_keys(inner))})


def rename_keys(df: DataFrame, col: str, mapping: Mapping[str, str], wrapper: str | None = None,
                name: str = "fields") -> DataFrame:
    """Parse literal record text and rename exact keys; the value under a target key wins."""
    record = L.parse_literal_record(col)
    if wrapper:
        record = L.unwrap_record(record, wrapper, col)[1]
    return df.withColumn(name, L.rename_record_keys(record, mapping))


def parse_record_list(df: DataFrame, col: str, name: str | None = None,
                      nested: str = "tt", date_pattern: str = DATE_KEY_PATTERN) -> DataFrame:
    """Parse literal list text to ``array<struct<amount, transaction_date, tt<t,from,to>>>``.

    Elements keep list order and repeats; ``'[]'`` gives an empty array; malformed text NULL.
    """
    arr = L.parse_literal_list(col)
    typed = F.transform(arr, lambda e: F.struct(
        e["amount"].alias("amount"),
        L.first_value_by_key(e, date_pattern).alias("transaction_date"),
        nested_record(e, nested).alias(nested),
    ))
    return df.withColumn(name or col, typed)


def nested_record(element: Column, key: str = "tt", fields: Sequence[str] = PARTY_FIELDS) -> Column:
    """The nested record under ``key`` as a struct of text fields; NULL when missing or None."""
    inner = L.parse_json_record(element[key])
    return F.when(inner.isNotNull(), F.struct(*[inner[f].alias(f) for f in fields]))


def explode_records(df: DataFrame, records: Column | str, keep: Sequence[str],
                    outer: bool = False, position: str = "position", element: str = "element") -> DataFrame:
    """One row per list element, with its zero-based ``position`` and the ``keep`` columns.

    ``records`` should be the parse expression itself, not a column named earlier: exploding a
    named column lets the optimizer copy the parse into an inferred filter. NULL, malformed and
    empty lists give no row, or one row with NULL position and element when ``outer``.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    return df.select(*keep, gen(_c(records)).alias(position, element))


def detach_nested(df: DataFrame, element: str, key: str = "tt") -> DataFrame:
    """Split a parsed record into ``fields`` (every key but ``key``) and ``tt`` (the nested record)."""
    e = F.col(element)
    return df.withColumns({
        "fields": F.map_filter(e, lambda k, v: k != F.lit(key)),
        key: nested_record(e, key),
    })


def flatten_fields(df: DataFrame, keep: Sequence[str], paths: Mapping[str, str]) -> DataFrame:
    """Lift struct fields to named columns, e.g. ``{"client_from": "tt.from"}``; NULL struct, NULL columns."""
    lifted = []
    for name, path in paths.items():
        head, *rest = path.split(".")
        c = F.col(head)
        for part in rest:
            c = c.getField(part)
        lifted.append(c.alias(name))
    return df.select(*keep, *lifted)
