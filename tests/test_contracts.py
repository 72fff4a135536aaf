"""Schema contracts, rule checks, cascade delete and serial ids on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flatbed.operators import contracts as C
from flatbed.operators.serial import with_serial_id
from flatbed.plans.schemas import ADDRESS_SCHEMA


def test_require_schema_passes_in_contract_order(spark):
    df = spark.createDataFrame([("c", "s", "r", "p", "k")], "city string, street string, runtime_id string, "
                                                          "post_code string, country string")
    out = C.require_schema(df, ADDRESS_SCHEMA)
    assert out.columns == ["runtime_id", "street", "city", "post_code", "country"]


def test_require_schema_lists_sorted_differences(spark):
    df = spark.createDataFrame([("a", 1, "x")], "runtime_id string, post_code int, extra string")
    with pytest.raises(C.SchemaMismatch) as err:
        C.require_schema(df, ADDRESS_SCHEMA)
    assert err.value.differences == [
        "missing city string", "missing country string", "extra extra string",
        "retyped post_code: int instead of string", "missing street string",
    ]


def test_cascade_delete_removes_only_linked_children(spark):
    parents = spark.createDataFrame([("a", None), ("b", "m"), ("c", None)], "runtime_id string, mail string")
    kids = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("z", 4)], "runtime_id string, v int")
    kept, children = C.cascade_delete(parents, {"kid": kids}, "runtime_id", F.col("mail").isNull())
    assert [r.runtime_id for r in kept.collect()] == ["b"]
    assert sorted(r.v for r in children["kid"].collect()) == [3, 4]


def test_serial_id_is_dense_and_ordered(spark):
    rows = [(f"r{i:03d}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "runtime_id string, k int").repartition(7)
    out = with_serial_id(df, ["k", "runtime_id"], partitions=5).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 201))
    ordered = [(r.k, r.runtime_id) for r in sorted(out, key=lambda r: r.id)]
    assert ordered == sorted((k, r) for r, k in rows)
