"""Cell-level jobs over whole small tables against the brute-force reader."""

import json
import re

from flatbed.plans import cells
from tests import oracle

BARE = re.compile(r"\d+(?:-\d+)?")


def _rows(spark, d):
    return spark.read.parquet(f"{d}/client_bronze.parquet").collect()


def _elements(rows):
    for r in rows:
        v = oracle.parse_literal(r.transactions)
        if isinstance(v, list):
            for i, e in enumerate(v):
                yield r.runtime_id, i, e


def test_element_level_jobs(spark, small_dir):
    rows = _rows(spark, small_dir)
    els = list(_elements(rows))
    got = {(r.runtime_id, r.position): r.amount for r in cells.run_explode_records(spark, small_dir).collect()}
    assert got == {(rid, i): e.get("amount") for rid, i, e in els}
    got = {(r.runtime_id, r.position): r.transaction_date for r in cells.run_unify_keys(spark, small_dir).collect()}
    assert got == {(rid, i): oracle.date_text(e) for rid, i, e in els}
    got = {(r.runtime_id, r.position): (r.fields, r.tt and tuple(r.tt))
           for r in cells.run_detach_nested(spark, small_dir).collect()}
    want = {}
    for rid, i, e in els:
        tt = e.get("tt") if isinstance(e.get("tt"), dict) else None
        want[(rid, i)] = ({k: v for k, v in e.items() if k != "tt"},
                          tt and (tt.get("t"), tt.get("from"), tt.get("to")))
    assert got == want
    outer = cells.run_explode_records_outer(spark, small_dir).collect()
    placeholders = sum(1 for r in outer if r.position is None)
    assert placeholders == sum(1 for r in rows if not oracle.parse_literal(r.transactions))
    assert len(outer) == len(els) + placeholders


def test_parsed_dates(spark, small_dir):
    els = list(_elements(_rows(spark, small_dir)))
    got = {(r.runtime_id, r.position): r.transaction_date and r.transaction_date.replace(tzinfo=None)
           for r in cells.run_parse_timestamp(spark, small_dir).collect()}
    assert got == {(rid, i): oracle.loose_timestamp(oracle.date_text(e)) for rid, i, e in els}


def _record(text):
    v = oracle.parse_literal(text)
    return v if isinstance(v, dict) else None


def test_record_level_jobs(spark, small_dir):
    rows = {r.runtime_id: r for r in _rows(spark, small_dir)}
    env = {r.runtime_id: (r.wrapped, r.inner_keys) for r in cells.run_unwrap_envelope(spark, small_dir).collect()}
    keys = {r.runtime_id: r.fields for r in cells.run_rename_keys(spark, small_dir).collect()}
    js = {r.runtime_id: r.json for r in cells.run_literal_to_json(spark, small_dir).collect()}
    for rid, r in rows.items():
        rec = _record(r.address)
        if rec is None:
            assert env[rid] == (None, None) and keys[rid] is None and js[rid] is None
            continue
        wrapped = list(rec) == ["address"] and isinstance(rec["address"], dict)
        inner = rec["address"] if wrapped else rec
        assert env[rid] == (wrapped, sorted(inner))
        renamed = {("post_code" if k == "post code" else k): v for k, v in inner.items() if k != "post code"}
        if "post code" in inner and "post_code" not in inner:
            renamed["post_code"] = inner["post code"]
        assert keys[rid] == {k: (json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, dict) else v)
                             for k, v in renamed.items()}
        assert json.loads(js[rid]) == rec


def test_quote_bare_codes_round_trip(spark, small_dir):
    rows = {r.runtime_id: r.address for r in _rows(spark, small_dir)}
    got = {r.runtime_id: r.address for r in cells.run_quote_bare_codes(spark, small_dir).collect()}
    for rid, text in rows.items():
        if text is None:
            assert got[rid] is None
            continue
        # Removing the added quotes around bare codes gives the input back.
        assert re.sub(r"'(\d+(?:-\d+)?)'", r"\1", got[rid]) == re.sub(r"'(\d+(?:-\d+)?)'", r"\1", text)
        if _record(text) is not None:
            assert oracle.parse_literal(got[rid]) == _record(text)
