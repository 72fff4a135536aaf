"""Python-literal record text (``{'a': 'x', 'b': None}``) as Spark columns.

The exports write nested cells with Python's ``repr``: single or double quotes, ``None`` for
null and, in dirty rows, bare codes such as ``00012`` or ``12345-678``. Spark's JSON reader
already accepts single quotes, so two quote-aware rewrites are enough before ``from_json``:

* ``None`` outside quoted text becomes ``null``;
* a bare token outside quoted text (a code such as ``00012`` or ``12345-678``, a number, or
  ``True``/``False``) is quoted, so it is read as its exact text (leading zeros kept) instead
  of failing as a JSON number or name.

Both rewrites anchor each match at the end of the previous one (``\\G``) and step over quoted
strings with possessive quantifiers, so text inside quotes is never touched and long cells do
not backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted string, single or double quotes, with backslash escapes.
QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""

_NONE_OUTSIDE_QUOTES = r"\G((?:" + QUOTED + r"""|(?!None\b)[^'"])*+)None\b"""
_BARE_CODE_OUTSIDE_QUOTES = r"\G((?:" + QUOTED + r"""|[^'"\d])*+)(\d++(?:-\d++)?+)"""

# Any bare token a literal may hold besides None: numbers and codes (00012, 12345-678, -5.25,
# 1e3) and the booleans True and False. Parsing keeps each as its exact text.
_BARE_TOKEN = r"-?\d[\d.eE+-]*+|True\b|False\b"
_BARE_TOKEN_OUTSIDE_QUOTES = r"\G((?:" + QUOTED + r"|(?!" + _BARE_TOKEN + r""")[^'"])*+)(""" + _BARE_TOKEN + ")"

RECORD_TYPE = "map<string,string>"
RECORD_LIST_TYPE = "array<map<string,string>>"
# A raw tab or other control character inside quoted text belongs to the text.
JSON_OPTIONS = {"allowUnquotedControlChars": "true"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def none_to_null(c: Column | str) -> Column:
    """Rewrite every ``None`` that stands outside quoted text as ``null``."""
    return F.regexp_replace(_col(c), _NONE_OUTSIDE_QUOTES, "$1null")


def quote_bare_codes(c: Column | str) -> Column:
    """Wrap each bare digit run (optionally ``-`` and digits) outside quoted text in single quotes."""
    return F.regexp_replace(_col(c), _BARE_CODE_OUTSIDE_QUOTES, "$1'$2'")


def quote_bare_tokens(c: Column | str) -> Column:
    """Quote every bare number, code or boolean outside quoted text, keeping its exact text."""
    return F.regexp_replace(_col(c), _BARE_TOKEN_OUTSIDE_QUOTES, "$1'$2'")


# A \xNN escape whose backslash is not itself escaped (an even run of backslashes before it).
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"


def hex_escapes_to_json(c: Column | str) -> Column:
    r"""Rewrite Python's ``\xNN`` escapes (written for unprintable characters) as JSON ``\u00NN``.

    Only cells holding a ``\x`` pay for the rewrite.
    """
    c = _col(c)
    return F.when(c.contains("\\x"), F.regexp_replace(c, _HEX_ESCAPE, "$1\\\\u00$2")).otherwise(c)


def prepare_literal(c: Column | str) -> Column:
    """Literal text made readable by Spark's lenient JSON reader: None as null, bare tokens quoted."""
    return quote_bare_tokens(none_to_null(hex_escapes_to_json(c)))


def literal_to_json(c: Column | str) -> Column:
    """Strict, compact JSON for literal text; NULL when the text is not a JSON value."""
    return F.get_json_object(prepare_literal(c), "$")


def _whole_cell(c: Column | str, kind: str) -> Column:
    """Literal text read as ``kind``; NULL if it is anything else, or if more text follows.

    Spark stops reading at the end of the value. A mark after the cell tells whether it got there. The parsed
    value is used twice, so it is handed to a function that gets it once.
    """
    text = F.concat(F.lit('{"cell": '), prepare_literal(c), F.lit(', "the cell ends here": "x"}'))
    parsed = F.from_json(text, f"cell {kind}, `the cell ends here` string", JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), lambda p: F.when(p["the cell ends here"] == "x", p["cell"])), 0)


def parse_literal_record(c: Column | str) -> Column:
    """Literal record text as ``map<string,string>`` in written key order.

    Nested records come back as compact JSON text, ready for :func:`parse_json_record`.
    NULL for NULL, empty, cut-off or otherwise unparseable text, also if more text follows the record.
    """
    return _whole_cell(c, RECORD_TYPE)


def parse_literal_list(c: Column | str) -> Column:
    """Literal list-of-records text as ``array<map<string,string>>``; NULL when malformed or followed by more text."""
    return _whole_cell(c, RECORD_LIST_TYPE)


def parse_json_record(c: Column | str) -> Column:
    """Strict JSON object text (a nested value of a parsed record) as ``map<string,string>``."""
    return F.from_json(_col(c), RECORD_TYPE)


def first_value_by_key(record: Column, key_pattern: str) -> Column:
    """Value of the first key, in written order, that matches ``key_pattern``; NULL if none."""
    matching = F.map_filter(record, lambda k, v: k.rlike(key_pattern))
    return F.get(F.map_values(matching), 0)


def unwrap_record(record: Column, key: str, text: Column | str) -> tuple[Column, Column]:
    """Split an envelope ``{key: {...}}`` from a plain record; ``text`` is the cell that ``record`` was parsed from.

    Returns ``(wrapped, inner)``: ``wrapped`` is true when ``key`` is the record's only key and
    its value is a record, false for any other record, NULL for a NULL record. ``inner`` is the
    wrapped record, or the record itself. A quoted value is text, whatever it looks like.
    """
    quoted = "\\Q" + key + "\\E"
    unquoted = _col(text).rlike(rf"""^\s*\{{\s*(?:'{quoted}'|"{quoted}")\s*:\s*\{{""")
    is_envelope = (F.size(record) == 1) & F.map_contains_key(record, key) & unquoted
    wrapped = F.when(record.isNotNull(), is_envelope)
    inner = F.when(is_envelope, parse_json_record(record[key])).otherwise(record)
    return wrapped, inner


def rename_record_keys(record: Column, mapping: dict[str, str]) -> Column:
    """Rename exact keys of a parsed record; an existing target key keeps its own value.

    Keys that would collide are resolved before renaming (the source key is dropped when the
    target key is present), so ``transform_keys`` never sees a duplicate.
    """
    out = record
    for old, new in mapping.items():
        out = _rename_one_key(out, old, new)
    return out


def _rename_one_key(record: Column, old: str, new: str) -> Column:
    src, dst = F.lit(old), F.lit(new)
    without_src = F.map_filter(record, lambda k, v: k != src)
    kept = F.when(F.map_contains_key(record, new), without_src).otherwise(record)
    return F.transform_keys(kept, lambda k, v: F.when(k == src, dst).otherwise(k))
