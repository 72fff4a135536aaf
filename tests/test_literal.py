"""Literal-text repairs and parsing on small rows built here, including odd ones."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatbed.functions import literal as L
from flatbed.operators.records import DATE_KEY_PATTERN
from flatbed.functions.temporal import parse_utc_timestamp, repair_datetime
from flatbed.functions.amounts import amount_value
from flatbed.plans.flatten import address_columns
from tests import oracle


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


def test_none_and_codes_outside_quotes_only(spark):
    text = "{'a': None, 'b': 'None here 12', 'c': 00012, 'd': 12345-678, \"e\": \"O'Hara 7\"}"
    out = one(spark, text, L.prepare_literal)
    assert out == "{'a': null, 'b': 'None here 12', 'c': '00012', 'd': '12345-678', \"e\": \"O'Hara 7\"}"


def test_quote_bare_codes_leaves_quoted_and_null(spark):
    assert one(spark, None, L.quote_bare_codes) is None
    assert one(spark, "{'x': '12'}", L.quote_bare_codes) == "{'x': '12'}"
    assert one(spark, "{'x': 12-}", L.quote_bare_codes) == "{'x': '12'-}"


def test_literal_to_json_is_strict_and_keeps_order(spark):
    text = "{'address': {'street': \"5 O'Hara Rd\", 'city': None, 'post code': 00001, 'zz': 'Ünï'}}"
    assert one(spark, text, L.literal_to_json) == \
        '{"address":{"street":"5 O\'Hara Rd","city":null,"post code":"00001","zz":"Ünï"}}'


def test_address_edge_cases(spark):
    # Made-up address cells covering each kind of dirt.
    rows = [
        ("{'address': {'street': '1 Market St', 'city': 'New York', 'post code': 00001, 'country': 'US'}}",
         ("1 Market St", "New York", "00001", "US")),
        ("{'street': 'x', 'post_code': '07', 'post code': '08'}", ("x", None, "07", None)),
        ("{'address': {'city': None, 'post_code': 00002-017}}", (None, None, "00002-017", None)),
        ("{'address': 'plain'}", (None, None, None, None)),
        ("{'address': {'street': 'cut", (None, None, None, None)),
        ("junk", (None, None, None, None)),
        ("", (None, None, None, None)),
        (None, (None, None, None, None)),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    cols = address_columns(F.col("t"))
    got = [tuple(r) for r in df.select(*[cols[c] for c in ("street", "city", "post_code", "country")]).collect()]
    assert got == [e for _, e in rows]
    assert [oracle.address(t) for t, _ in rows] == [e for _, e in rows]


def test_list_parse_and_key_spellings(spark):
    text = ("[{'tt': {'t': 'pay', 'from': 'A', 'to': 'B'}, 'amount': '$1', 'Transaction Date': '2024_03-09 10:11:12.5'},"
            " {'amount': None, 'tt': None, 'type': 'transaction_fee'}]")
    arr = one(spark, text, L.parse_literal_list)
    assert [e["amount"] for e in arr] == ["$1", None]
    assert one(spark, "[{'amount': '$1'", L.parse_literal_list) is None
    assert one(spark, "[]", L.parse_literal_list) == []


def test_datetime_repair_and_parse(spark):
    cases = {
        "2024_03-0910:11:12.123456": "2024-03-09 10:11:12.123456",
        "2024/03/09 10:11:12.5": "2024-03-09 10:11:12.5",
        "2024-03-09 10:11:12": "2024-03-09 10:11:12",
        "2024-03-09": "2024-03-09",
        "": "",
    }
    for raw, fixed in cases.items():
        assert one(spark, raw, repair_datetime) == fixed
    assert one(spark, "2024-02-30 10:11:12", parse_utc_timestamp) is None
    assert one(spark, "2024-03-09", parse_utc_timestamp) is None
    got = one(spark, "2024-03-09 10:11:12.5", parse_utc_timestamp)
    assert got.replace(tzinfo=None).isoformat() == "2024-03-09T10:11:12.500000"


def test_amounts(spark):
    cases = {"$12.30": "12.300000", "-$1,234.5": "-1234.500000", " 7 ": "7.000000", "$1,23": None,
             "$27.370000": "27.370000", "abc": None, None: None, "$": None}
    for raw, want in cases.items():
        got = one(spark, raw, amount_value)
        assert (None if got is None else str(got)) == want, raw
        o = oracle.amount_value(raw)
        assert (None if o is None else str(o)) == want, raw


# Any character of the basic plane but surrogates: repr escapes the unprintable ones as \xNN or \uNNNN.
characters = st.characters(blacklist_categories=("Cs",), max_codepoint=0xFFFF)
text_values = st.text(alphabet=characters, max_size=12)
scalars = st.one_of(st.booleans(), st.integers(-10**9, 10**9),
                    st.floats(allow_nan=False, allow_infinity=False, width=32))
records = st.dictionaries(st.from_regex(r"[a-z][a-z _]{0,8}", fullmatch=True),
                          st.one_of(st.none(), text_values, scalars), max_size=5)


def as_text(v):
    """What a parsed field holds: strings as they are, other scalars as their literal text."""
    return v if v is None or isinstance(v, str) else repr(v)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(records, max_size=4), min_size=30, max_size=30))
def test_repr_round_trip(spark, cases):
    """``repr`` of random records parses back to the same keys and values (scalars as their text),
    escapes included."""
    df = spark.createDataFrame([(i, repr(c)) for i, c in enumerate(cases)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", L.parse_literal_list(F.col("t")).alias("p")).collect()}
    for i, recs in enumerate(cases):
        assert [dict(p) for p in got[i]] == [{k: as_text(v) for k, v in r.items()} for r in recs]


def test_transaction_edge_cases(spark):
    from flatbed.plans.flatten import flatten_transactions
    # Made-up transaction cells covering each kind of dirt.
    cells = {
        "fee": "[{'amount': '$1', 'transaction_date': '2024-03-09 10:11:12', 'tt': {'t': 'transaction_fee', 'from': 'A', 'to': 'B'}}]",
        "spaced_key": "[{'Transaction Date': '2024/03/09 10:11:12.5', 'amount': '$2', 'tt': {'t': 'pay', 'from': 'A', 'to': 'B'}}]",
        "no_tt_first": "[{'amount': '$3', 'transactionDate': '2024_03-0910:11:12.123456'}, {'amount': '$4', 'tt': None}]",
        "empty": "[]", "null": None, "cut": "[{'amount': '$5', 'tt': {'t'",
        "date_only": "[{'amount': '$6', 'transaction_date': '2024-03-09', 'tt': {'t': 'x', 'from': 'A', 'to': 'B'}}]",
    }
    df = spark.createDataFrame(list(cells.items()), "runtime_id string, transactions string")
    got = {}
    for r in flatten_transactions(df).collect():
        got.setdefault(r.runtime_id, []).append(
            (r.amount, r.transaction_date and r.transaction_date.replace(tzinfo=None).isoformat(sep=" "),
             r.transaction_type, r.client_from))
    assert got["fee"] == [("$1", "2024-03-09 10:11:12", "transaction_fee", "A")]
    assert got["spaced_key"] == [("$2", "2024-03-09 10:11:12.500000", "pay", "A")]
    assert got["no_tt_first"] == [("$3", "2024-03-09 10:11:12.123456", None, None), ("$4", None, None, None)]
    assert got["date_only"] == [("$6", None, "x", "A")]
    assert not {"empty", "null", "cut"} & set(got)


def test_repeated_key_keeps_last_value(spark):
    # Made-up record with a key written twice, as Python's dict literal allows.
    assert dict(one(spark, "{'a': 'x', 'b': 1, 'a': None}", L.parse_literal_record)) == {"a": None, "b": "1"}


def test_whole_cell_is_read(spark):
    # Made-up cells with text after the value, a raw tab inside one, and a doubled bracket.
    cells = ["{'a': 'x'}", "{'a': 'x\ty'}", "{'a': 'x'} z", "{'a': 'x'}}", "{'a': 'x'}, {'a': 'y'}", "junk", "", None]
    rows = spark.createDataFrame([(c, None if c is None else f"[{c}]") for c in cells] + [("{}", "[{'a': 'x'}]]"), ("{}", "[{'a': 'x'}] z"), ("{}} x", "[{'a': '$1'}]} x"), ("{}]", "[] ,")],
                                 "record string, list string")
    got = rows.select(L.parse_literal_record("record").alias("r"), L.parse_literal_list("list").alias("l")).collect()
    assert [g.r for g in got] == [{"a": "x"}, {"a": "x\ty"}, None, None, None, None, None, None, {}, {}, None, None]
    assert [g.l for g in got] == [[{"a": "x"}], [{"a": "x\ty"}], None, None, [{"a": "x"}, {"a": "y"}], None, [], None, None, None, None, None]


def test_quoted_records_are_text(spark):
    # Made-up cells: an envelope, text that looks like one, and a key beside it.
    cells = ["{'address': {'street': 'x'}}", """{'address': '{"street": "x"}'}""", """ { "address" : {"street": "y"}}""", "{'address': {}, 'b': 'c'}"]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    wrapped, inner = L.unwrap_record(L.parse_literal_record("cell"), "address", "cell")
    got = [(r.w, r.i.get("street")) for r in rows.select(wrapped.alias("w"), inner.alias("i")).collect()]
    assert got == [(True, "x"), (False, None), (True, "y"), (False, None)]


def test_a_final_line_break_is_not_ignored(spark):
    from flatbed.functions.temporal import parse_loose_timestamp, repair_datetime
    rows = spark.createDataFrame([("2024/01/02 03:04:05\n",), ("2024/01/02 03:04:05",)], "t string")
    got = rows.select(repair_datetime(F.col("t")), parse_loose_timestamp(F.col("t")).isNull(),
                      L.first_value_by_key(L.parse_literal_record(F.lit("{'transaction_date\\n': 'x'}")), DATE_KEY_PATTERN)).collect()
    assert [tuple(r) for r in got] == [("2024/01/02 03:04:05\n", True, None), ("2024-01-02 03:04:05", False, None)]
