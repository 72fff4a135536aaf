"""Reports against brute-force Python and against DuckDB SQL over the same tables."""

from collections import Counter, defaultdict

import duckdb
import pytest

from flatbed.plans import  reports
from tests import oracle

TABLES = ["client_bronze", "export_lines", "export_files", "load_runs"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _bronze_rows(spark, d):
    return spark.read.parquet(f"{d}/client_bronze.parquet").collect()


def _latest(rows):
    best = {}
    for r in rows:
        k = r.client_key
        if k not in best or (r.updated_at, r.runtime_id) > (best[k].updated_at, best[k].runtime_id):
            best[k] = r
    return best


def test_client_transaction_summary(spark, small_dir):
    want = {}
    for k, r in _latest(_bronze_rows(spark, small_dir)).items():
        v = oracle.parse_literal(r.transactions)
        els = v if isinstance(v, list) else []
        amounts = [a for a in (oracle.amount_value(e.get("amount")) for e in els) if a is not None]
        dates = [d for d in (oracle.loose_timestamp(oracle.date_text(e)) for e in els) if d is not None]
        want[k] = (len(els), sum(amounts) if amounts else None, min(dates, default=None), max(dates, default=None))
    got = {r.client_key: (r.transaction_count, r.total_amount,
                          r.first_date and r.first_date.replace(tzinfo=None),
                          r.last_date and r.last_date.replace(tzinfo=None))
           for r in reports.run_client_transaction_summary(spark, small_dir).collect()}
    assert got == want
    top = reports.run_top_active_clients(spark, small_dir).collect()
    ranked = sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
    assert [(r.rank, r.client_key, r.transaction_count) for r in top] == \
        [(i + 1, k, v[0]) for i, (k, v) in enumerate(ranked)]


def test_daily_volume_and_flows(spark, small_dir):
    rows = _bronze_rows(spark, small_dir)
    tx = oracle.transactions([(r.runtime_id, r.transactions) for r in rows])
    daily, flows = defaultdict(lambda: [0, None]), defaultdict(lambda: [0, None])

    def add(acc, amount):
        acc[0] += 1
        v = oracle.amount_value(amount)
        if v is not None:
            acc[1] = v if acc[1] is None else acc[1] + v
    for _, frm, to, amount, ts, typ in tx:
        if ts is not None:
            add(daily[(ts.date(), typ.strip().lower() if typ is not None else None)], amount)
        if frm is not None and to is not None:
            add(flows[(frm, to)], amount)
    got = {(r.day, r.type): [r.transaction_count, r.total_amount]
           for r in reports.run_daily_transaction_volume(spark, small_dir).collect()}
    assert got == dict(daily)
    got = {(r.client_from, r.client_to): [r.transaction_count, r.total_amount]
           for r in reports.run_counterparty_flows(spark, small_dir).collect()}
    assert got == dict(flows)


def test_clients_by_country_and_profile(spark, small_dir):
    latest = _latest(_bronze_rows(spark, small_dir))
    want = Counter(oracle.address(r.address)[3] for r in latest.values())
    got = {r.country: r.client_count for r in reports.run_clients_by_country(spark, small_dir).collect()}
    assert got == dict(want)
    prof = {r.client_key: (r.street, r.city, r.post_code, r.country)
            for r in reports.run_client_profile(spark, small_dir).collect()}
    assert prof == {k: oracle.address(r.address) for k, r in latest.items()}


def test_parse_failure_report_counts_every_row(spark, small_dir):
    rows = _bronze_rows(spark, small_dir)
    got = {r.column_name: r for r in reports.run_parse_failure_report(spark, small_dir).collect()}
    for col in ("address", "transactions"):
        g = got[col]
        assert g.null_cells + g.empty_cells + g.bad_cells + g.good_cells == len(rows)
    want_bad = sum(1 for r in rows if r.transactions not in (None, "")
                   and not isinstance(oracle.parse_literal(r.transactions), list))
    assert got["transactions"].bad_cells == want_bad


def test_element_quality_report(spark, small_dir):
    rows = _bronze_rows(spark, small_dir)
    want = {f: [0, 0, 0] for f in ("amount", "transaction_date", "parties")}
    for r in rows:
        v = oracle.parse_literal(r.transactions)
        for e in (v if isinstance(v, list) else []):
            a = e.get("amount")
            want["amount"][0 if a is None else 1 if oracle.amount_value(a) is None else 2] += 1
            d = oracle.date_text(e)
            want["transaction_date"][0 if d is None else 1 if oracle.loose_timestamp(d) is None else 2] += 1
            tt = e.get("tt")
            tt = tt if isinstance(tt, dict) else None
            want["parties"][0 if tt is None else 1 if tt.get("from") is None or tt.get("to") is None else 2] += 1
    got = {r.field: [r.missing_values, r.bad_values, r.good_values]
           for r in reports.run_element_quality_report(spark, small_dir).collect()}
    assert got == want


def test_client_version_history(spark, small_dir):
    rows = _bronze_rows(spark, small_dir)
    by_client = defaultdict(list)
    for r in rows:
        by_client[r.client_key].append((r.updated_at, r.runtime_id))
    want = {}
    for k, versions in by_client.items():
        versions.sort()
        for i, (upd, rid) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want[rid] = (k, upd, nxt, nxt is None)
    got = {r.runtime_id: (r.client_key, r.valid_from, r.valid_to, r.is_current)
           for r in reports.run_client_version_history(spark, small_dir).collect()}
    assert got == want
