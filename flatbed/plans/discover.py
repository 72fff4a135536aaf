"""Which keys the nested cells hold, and what their values look like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions import literal as L
from flatbed.plans.reports import bronze
from flatbed.session import checkpoint_root

# Stand-ins for an escaping backslash and the quote after it: code points that Unicode sets aside for use within a program.
_BACKSLASH, _SINGLE, _DOUBLE = "\ufdd0", "\ufdd1", "\ufdd2"
# Put before quoted text, so that it differs from a bare value or a record after parsing. No bare value starts with it.
_TEXT = "="
_QUOTED = r"""(?s)(['"])((?:(?!\1).)*+)\1"""
_MEMBERS = "array<struct<key:string,value:string>>"


def _marked(cell: Column) -> Column:
    """Literal text whose quoted parts are marked as such and hold no escapes, ready for the JSON reader."""
    plain = F.replace(cell, F.lit("\\\\"), F.lit(_BACKSLASH * 2))
    plain = F.replace(plain, F.lit("\\'"), F.lit(_BACKSLASH + _SINGLE))
    plain = F.replace(plain, F.lit('\\"'), F.lit(_BACKSLASH + _DOUBLE))
    plain = F.replace(plain, F.lit("\\"), F.lit(_BACKSLASH))
    marked = F.regexp_replace(plain, _QUOTED, "$1" + _TEXT + "$2$1")
    return F.ltrim(L.quote_bare_tokens(L.none_to_null(marked)), F.lit(" \t\r\n"))


def _members(value: Column) -> Column:
    """What a record or list holds: its values with their keys, or its elements without."""
    fields = F.map_entries(F.from_json(value, L.RECORD_TYPE, L.JSON_OPTIONS))
    elements = F.arrays_zip(F.array().cast("array<string>"), F.from_json(value, "array<string>", L.JSON_OPTIONS))
    return F.when(value.startswith("{"), fields.cast(_MEMBERS)).otherwise(elements.cast(_MEMBERS))


def _opened(values: DataFrame) -> DataFrame:
    """``values`` with every record and list that is still closed followed by its members.

    A NULL among the members stands for the value itself. Paths and kinds are worked out after the generator, in
    generated code, which lambda functions would not have. Of a text that was opened only the bracket is kept.
    """
    itself = F.lit(None).cast("struct<key:string,value:string>")
    members = F.when(F.col("closed"), F.array_append(_members(F.col("value")), itself)).otherwise(F.array(itself))
    rows = values.select("*", F.explode(members).alias("m"))
    key, value, same = F.col("m.key"), F.col("m.value"), F.col("m").isNull()
    written = F.when(key.startswith(_TEXT), F.substr(key, F.lit(2))).otherwise(key)
    return rows.select(
        "column_name", F.when(key.isNull(), F.col("path")).otherwise(F.concat_ws("/", "path", written)).alias("path"),
        F.when(~same, value).when(F.col("closed"), F.left("value", F.lit(1))).otherwise(F.col("value")).alias("value"),
        F.when(same, F.col("named")).otherwise(key.isNotNull()).alias("named"),
        F.coalesce(value.startswith("{") | value.startswith("["), F.lit(False)).alias("closed"))


def nested_schema(cells: DataFrame, depth: int = 4) -> DataFrame:
    """Every key in literal ``cells`` (column_name, cell) with the kinds of its values, how many there are and how long.

    One row per ``column_name``, ``path`` and ``kind``. The path joins the keys that lead to a value by ``/``, as
    written; lists add nothing to it. The kind is ``record``, ``list``, ``text`` (quoted), ``null`` (None) or ``bare``.
    ``max_length`` counts the characters of texts and bare values as written, escapes included. Elements of lists
    are no values of a key, but records among them are read on. Cells have to be complete records or lists.

    All levels are read in one pass. ``depth`` is a first guess at their number: should values lie
    deeper, the pass is repeated with twice as many.
    """
    checkpoint_root(cells.sparkSession)
    values = cells.select("column_name", F.lit(None).cast("string").alias("path"), _marked(F.col("cell")).alias("value"),
                          F.lit(False).alias("named"), F.lit(True).alias("closed"))
    for _ in range(depth):
        values = _opened(values)
    value = F.col("value")
    kind = (F.when(value.isNull(), "null").when(value.startswith(_TEXT), "text").when(value.startswith("{"), "record")
            .when(value.startswith("["), "list").otherwise("bare"))
    length = F.when(kind == "text", F.length(value) - 1).when(kind == "bare", F.length(value))
    found = values.where("named or closed").groupBy("column_name", "path", kind.alias("kind")).agg(
        F.count_if("named").alias("occurrences"), F.max(length).alias("max_length"), F.max("closed").alias("closed")).checkpoint(eager=True)
    if not found.where("closed").isEmpty():
        return nested_schema(cells, 2 * depth)
    written = F.translate("path", _BACKSLASH + _SINGLE + _DOUBLE, "\\'\"")
    return found.select("column_name", written.alias("path"), "kind", "occurrences", "max_length")


def run_discover_nested_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, kinds and lengths in the address and transactions cells that parse."""
    table = bronze(spark, tables_dir, ["address", "transactions"])
    good = {"address": L.parse_literal_record("address"), "transactions": L.parse_literal_list("transactions")}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(parsed.isNotNull(), F.col(c)).alias("cell")) for c, parsed in good.items()])
    return nested_schema(table.select(F.explode(cells).alias("c")).select("c.*").where("cell is not null"))
