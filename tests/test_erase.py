"""Clients erased from the stored tables, against Python's own regular expressions."""

import re

from flatbed.plans.erase import erase_clients, erase_from_tables
from flatbed.plans.flatten import flatten_addresses, flatten_transactions
from tests.oracle import multiset


def test_mentions_are_whole_names(spark):
    # Made-up texts, some of them cut off.
    texts = ["C1", "C1C1 C1", "xC1 C12 C1, c1 'C1'", "C01 C1.C1_C2", None, "", "[{'from': 'C1", "éC1é C3"]
    df = spark.createDataFrame([(str(i), 5, t) for i, t in enumerate(texts)] + [("x", 1, "C5"), ("n", None, "C1")],
                               "runtime_id string, client_key long, transactions string")
    got = {r.runtime_id: (r.transactions, r.erased_mentions) for r in erase_clients(df, spark.createDataFrame([(1,), (1,), (3,), (None,)], "client_key long")).collect()}
    e = "erased"
    want = [(e, 1), (f"C1C1 {e}", 1), (f"xC1 C12 {e}, c1 '{e}'", 2), (f"C01 {e}.{e}_C2", 2), (None, 0), ("", 0), (f"[{{'from': '{e}", 1), (f"é{e}é {e}", 2)]
    assert got == {str(i): w for i, w in enumerate(want)} | {"n": (e, 1)}


def test_stored_tables_are_replaced(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/client_bronze.parquet")
    paths = [str(tmp_path / t) for t in ("bronze", "address", "transaction")]
    table.write.parquet(paths[0])
    rows = table.collect()
    gone = {r.client_key for r in rows if r.mail is None}
    clients = table.where("mail is null").select("client_key").distinct().checkpoint()
    want = {}
    for r in rows:
        if r.client_key not in gone:
            count = 0

            def swap(m):
                nonlocal count
                hit = m.group()[1:] in {str(k) for k in gone}
                count += hit
                return "erased" if hit else m.group()
            text = r.transactions and re.sub(r"(?<![A-Za-z0-9])C[0-9]+(?![A-Za-z0-9])", swap, r.transactions)
            want[r.runtime_id] = (r.client_key, text, count)
    got = erase_from_tables(spark, clients, *paths)
    assert {r.runtime_id: (r.client_key, r.transactions, r.erased_mentions) for r in got.collect()} == want
    assert sum(w[2] for w in want.values()) > 0
    stored = spark.read.parquet(paths[0])
    assert stored.columns == table.columns and stored.count() == len(want)
    assert multiset(spark.read.parquet(paths[1]).collect()) == multiset(flatten_addresses(stored).collect())
    assert multiset(spark.read.parquet(paths[2]).collect()) == multiset(flatten_transactions(stored).collect())
    assert erase_from_tables(spark, clients, *paths).where("erased_mentions > 0").isEmpty() and spark.read.parquet(paths[0]).count() == len(want)
