"""Flattening over the whole small tables against the brute-force reader."""

import re

from flatbed.plans import flatten as FL
from flatbed.plans.reports import bronze
from tests import oracle


def test_transactions_match_brute_force(spark, small_dir):
    b = bronze(spark, small_dir, ["runtime_id", "transactions"])
    want = oracle.multiset(oracle.transactions([(r[0], r[1]) for r in b.collect()]))
    got = oracle.multiset(FL.flatten_transactions(b).collect())
    assert got == want


def test_addresses_match_brute_force(spark, small_dir):
    b = bronze(spark, small_dir, ["runtime_id", "address"])
    want = oracle.multiset((r[0], *oracle.address(r[1])) for r in b.collect())
    got = oracle.multiset(FL.flatten_addresses(b).collect())
    assert got == want
    assert FL.flatten_addresses(b).count() == b.count()


def test_jobs_write_contract_schemas(spark, small_dir):
    tx = FL.run_flatten_transactions(spark, small_dir)
    assert [f.name for f in tx.schema.fields] == ["runtime_id", "client_from", "client_to", "amount",
                                                  "transaction_date", "transaction_type"]
    addr = FL.run_flatten_addresses(spark, small_dir)
    assert addr.count() == spark.read.parquet(f"{small_dir}/client_bronze.parquet").count()


def test_flatten_plan_has_no_shuffle_or_python(spark, small_dir):
    df = FL.flatten_transactions(spark.read.parquet(f"{small_dir}/client_bronze.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(ArrayType") + optimized.count("jsontostructs(ArrayType") <= 1
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(read.split(",")) == ["runtime_id:string", "transactions:string"]


def test_odd_rows_keep_row_counts(spark, data_root):
    b = spark.read.parquet(f"{data_root}/odd/client_bronze.parquet")
    assert FL.flatten_addresses(b).count() == b.count()
    rows = [(r[0], r[1]) for r in b.select("runtime_id", "transactions").collect()]
    assert FL.flatten_transactions(b).count() == len(oracle.transactions(rows))


def test_odd_tables_match_brute_force(spark, data_root):
    b = spark.read.parquet(f"{data_root}/odd/client_bronze.parquet")
    rows = b.select("runtime_id", "transactions", "address").collect()
    assert oracle.multiset(FL.flatten_transactions(b).collect()) == \
        oracle.multiset(oracle.transactions([(r[0], r[1]) for r in rows]))
    assert oracle.multiset(FL.flatten_addresses(b).collect()) == \
        oracle.multiset((r[0], *oracle.address(r[2])) for r in rows)
