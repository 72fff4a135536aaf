"""Delivery jobs against Python's csv module and the brute-force literal reader."""

import csv
import datetime as dt
from collections import defaultdict

from flatbed.plans import deliveries
from tests import oracle


def _lines(spark, d):
    return sorted(spark.read.parquet(f"{d}/export_lines.parquet").collect(), key=lambda r: (r.file_id, r.line_no))


def _cells(line):
    return next(csv.reader([line]))


def _ts(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None
    except ValueError:
        return None


def test_export_file_stats(spark, small_dir):
    per = defaultdict(lambda: {"rows": 0, "clients": set(), "seen": set(), "rep": 0, "el": 0})
    for r in _lines(spark, small_dir):
        if r.line_no < 1:
            continue
        p = per[r.file_id]
        p["rows"] += 1
        p["rep"] += r.line in p["seen"]
        p["seen"].add(r.line)
        cells = _cells(r.line)
        if cells and cells[0].strip().lstrip("-").isdigit():
            p["clients"].add(int(cells[0]))
        v = oracle.parse_literal(cells[5]) if len(cells) > 5 and cells[5] else None
        p["el"] += len(v) if isinstance(v, list) else 0
    got = {r.file_id: (r.data_rows, r.distinct_clients, r.repeated_lines, r.transaction_elements)
           for r in deliveries.run_export_file_stats(spark, small_dir).collect()}
    assert got == {f: (p["rows"], len(p["clients"]), p["rep"], p["el"]) for f, p in per.items()}


def test_late_export_records(spark, small_dir):
    stored = defaultdict(lambda: None)
    for r in spark.read.parquet(f"{small_dir}/client_bronze.parquet").select("client_key", "updated_at").collect():
        t = r.updated_at.replace(tzinfo=None)
        stored[r.client_key] = t if stored[r.client_key] is None else max(stored[r.client_key], t)
    want = set()
    for r in _lines(spark, small_dir):
        if r.line_no < 1:
            continue
        cells = _cells(r.line)
        if len(cells) < 8 or not cells[0].isdigit():
            continue
        key, upd = int(cells[0]), _ts(cells[7])
        if upd is not None and stored[key] is not None and upd < stored[key]:
            want.add((r.file_id, r.line_no))
    got = {(r.file_id, r.line_no) for r in deliveries.run_late_export_records(spark, small_dir).collect()}
    assert got == want


def test_merge_keeps_newest_per_client(spark, small_dir):
    merged = {r.client_key: r for r in deliveries.run_merge_client_versions(spark, small_dir).collect()}
    bronze = spark.read.parquet(f"{small_dir}/client_bronze.parquet").select("client_key", "updated_at").collect()
    keys = {r.client_key for r in bronze}
    for r in _lines(spark, small_dir):
        cells = _cells(r.line)
        if r.line_no >= 1 and cells and cells[0].isdigit():
            keys.add(int(cells[0]))
    assert set(merged) == keys
    for r in bronze:
        m = merged[r.client_key]
        assert m.updated_at is not None and m.updated_at >= r.updated_at


def test_merge_picks_by_the_ranking(spark, small_dir):
    files = {r.file_id: r.exported_at.replace(tzinfo=None)
             for r in spark.read.parquet(f"{small_dir}/export_files.parquet").collect()}
    cands = {}

    def offer(key, rank, values):
        if key not in cands or rank > cands[key][0]:
            cands[key] = (rank, values)
    low = dt.datetime.min
    for r in spark.read.parquet(f"{small_dir}/client_bronze.parquet").collect():
        upd = r.updated_at.replace(tzinfo=None)
        offer(r.client_key, (upd, 0, low, -1, -1, r.runtime_id), ("bronze", upd, r.names))
    for r in _lines(spark, small_dir):
        if r.line_no < 1:
            continue
        cells = _cells(r.line)
        if not cells or not cells[0].isdigit():
            continue
        upd = _ts(cells[7]) if len(cells) > 7 else None
        names = cells[1] if len(cells) > 1 and cells[1] != "" else None
        offer(int(cells[0]), (upd or low, 1, files.get(r.file_id, low), r.file_id, r.line_no, ""),
              ("export", upd, names))
    got = {r.client_key: (r.source, r.updated_at and r.updated_at.replace(tzinfo=None), r.names)
           for r in deliveries.run_merge_client_versions(spark, small_dir).collect()}
    assert got == {k: v for k, (_, v) in cands.items()}
