"""Brute-force versions of the jobs for tests: plain Python over collected rows.

The literal parser below is written independently of the Spark expressions under test: a
small recursive-descent reader of Python-literal records, lists, strings, None and bare codes.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal, InvalidOperation


class ParseError(ValueError):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s, self.i = text, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise ParseError("end")
        c = self.s[self.i]
        if c == "{":
            return self.record()
        if c == "[":
            return self.list()
        if c in "'\"":
            return self.string()
        if self.s.startswith("None", self.i):
            self.i += 4
            return None
        m = re.compile(r"-?\d[\d.eE+-]*|True\b|False\b").match(self.s, self.i)
        if m:
            self.i = m.end()
            return m.group(0)
        raise ParseError(f"unexpected {c!r}")

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while self.i < len(self.s):
            c = self.s[self.i]
            if c == "\\" and self.i + 1 < len(self.s):
                out.append(self.s[self.i + 1])
                self.i += 2
                continue
            if c == q:
                self.i += 1
                return "".join(out)
            out.append(c)
            self.i += 1
        raise ParseError("open string")

    def record(self):
        self.i += 1
        out = {}
        self.ws()
        if self.s[self.i:self.i + 1] == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            k = self.string()
            self.ws()
            if self.s[self.i:self.i + 1] != ":":
                raise ParseError("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.s[self.i:self.i + 1]
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise ParseError("record")

    def list(self):
        self.i += 1
        out = []
        self.ws()
        if self.s[self.i:self.i + 1] == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.s[self.i:self.i + 1]
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise ParseError("list")


def parse_literal(text):
    """The value of literal text, or None when it is NULL, empty or malformed."""
    if text is None or text == "":
        return None
    try:
        reader = _Reader(text)
        value = reader.value()
        reader.ws()
        return value if reader.i == len(text) else None
    except (ParseError, IndexError):
        return None


DATE_KEY = re.compile(r"(?i)^transaction[a-z_ ]*\Z")
LOOSE = re.compile(r"^ *(\d{4})\D(\d{2})\D(\d{2})(?: *|T)(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))? *\Z")
AMOUNT = re.compile(r"^(-?)\$?((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)\Z")


def loose_timestamp(text):
    if text is None:
        return None
    m = LOOSE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, f = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((f or "0").ljust(6, "0")))
    except ValueError:
        return None


def amount_value(text):
    if text is None:
        return None
    m = AMOUNT.match(text.strip())
    if not m:
        return None
    try:
        v = Decimal(m.group(1) + m.group(2).replace(",", ""))
    except InvalidOperation:
        return None
    return v.quantize(Decimal("0.000001"))


def date_text(element):
    key = next((k for k in element if DATE_KEY.match(k)), None)
    return element.get(key) if key is not None else None


def transactions(rows):
    """Flattened transaction tuples from (runtime_id, transactions text) pairs."""
    out = []
    for rid, text in rows:
        v = parse_literal(text)
        if not isinstance(v, list):
            continue
        for e in v:
            tt = e.get("tt") if isinstance(e, dict) else None
            tt = tt if isinstance(tt, dict) else {}
            out.append((rid, tt.get("from"), tt.get("to"), e.get("amount"), loose_timestamp(date_text(e)), tt.get("t")))
    return out


def address(text):
    v = parse_literal(text)
    if isinstance(v, dict) and list(v) == ["address"] and isinstance(v["address"], dict):
        v = v["address"]
    if not isinstance(v, dict):
        v = {}
    post = v["post_code"] if "post_code" in v else v.get("post code")
    return (v.get("street"), v.get("city"), post, v.get("country"))


def multiset(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _norm(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, dict):
        return tuple(sorted(x.items()))
    if isinstance(x, list):
        return tuple(_norm(v) for v in x)
    return x
