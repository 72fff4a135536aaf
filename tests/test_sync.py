"""Stored tables brought up to date, against plain Python comparisons of old and new versions."""

import datetime as dt
import os
from collections import Counter
from flatbed.plans.flatten import flatten_addresses, flatten_transactions
from flatbed.plans.sync import stored_table, sync_tables

VERSION = "client_key long, runtime_id string, names string, mail string, account_created_at timestamp, address string, transactions string"


def contents(tables):
    """Rows without runtime_id, with the client that each row links to in place of it."""
    owner = {r.runtime_id: r.client_key for r in tables["client"].collect()}
    return {name: Counter((owner[r.runtime_id], *[v for k, v in r.asDict().items() if k != "runtime_id"]) for r in df.collect())
            for name, df in tables.items()}


def stored(spark, root):
    return {name: stored_table(spark, root, name) for name in ("client", "address", "transaction")}


def files(root):
    return {(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(root) for f in names}


def test_only_changed_buckets_are_written(spark, tmp_path):
    # Made-up clients; one loses its only transaction, one repeats its own, one has no key.
    root, at = str(tmp_path / "serving"), dt.datetime(2024, 1, 1)
    one, two = "[{'amount': '$1'}]", "[{'amount': '$1'}, {'amount': '$1'}]"
    rows = [(k, f"1_{k}", "Ann", None, at, "{'city': 'Ulm'}", one) for k in range(12)]
    frame = lambda rows: spark.createDataFrame(rows, VERSION)
    sync_tables(frame(rows), root, 50)
    before = files(root)
    changed = [(3, "2_3", "Ann", None, at, "{'city': 'Ulm'}", "[]"), (4, "2_4", "Ann", None, at, None, two), (None, "2_5", "No", None, at, None, one)]
    got = {tuple(r) for r in sync_tables(frame(changed), root, 50).collect()}
    assert got == {(3, "same", "same", 0, 1), (4, "same", "changed", 1, 0)}
    tables = {name: df.collect() for name, df in stored(spark, root).items()}
    assert Counter(r.client_key for r in tables["transaction"]) == Counter({k: 1 for k in range(12) if k != 3}) + Counter([4])
    assert {r.runtime_id for t in tables.values() for r in t} == {f"1_{k}" for k in range(12)}
    after = files(root)
    kept = [f for f in before if after.get(f) == before[f] and f[1].endswith(".parquet")]
    assert len(kept) >= 12 * 3 - 10
