"""Joins that adaptive execution can split give the same rows as plain joins, and are split."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flatbed.operators.graph import connected_components, pagerank
from flatbed.operators.skew import hot_keys, skew_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, how):
    # Made-up rows: key "hot" holds a third of the left side; some keys have no match; NULL keys.
    left = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(600)]
                                 + [(None, 1)], "k string, v int")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"R{i}") for i in range(0, 50, 2)], "k string, r string")
    assert hot_keys(left, "k", 0.1) == ["hot"]
    want = Counter(tuple(r) for r in left.join(right, "k", how).collect())
    assert Counter(tuple(r) for r in skew_join(left, right, "k", how).collect()) == want
    renamed = skew_join(left, right.withColumnRenamed("k", "key"), "k", how, right_on="key")
    assert Counter(tuple(r) for r in renamed.collect()) == want


def test_left_join_with_a_side_derived_from_the_left_keeps_the_key(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    repeated = left.where("k is not null").groupBy("k").agg(F.count("*").alias("n")).where("n > 1")
    got = {tuple(r) for r in skew_join(left, repeated, "k", "left").collect()}
    assert got == {("a", 1, 2), ("a", 2, 2), ("b", 3, None), (None, 4, None)}


def test_hot_partition_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        edges = spark.range(200_000).select(F.when(F.col("id") % 10 < 9, 7).otherwise(F.col("id")).alias("u"),
                                            F.xxhash64("id").alias("v"))
        found = skew_join(edges, edges.groupBy("u").agg(F.min("v").alias("m")), "u")
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_hub_component_and_loops(spark):
    edges = spark.createDataFrame([(5, i) for i in range(6, 200)] + [(1, 5), (300, 301), (400, 400), (None, 2)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 1 for i in [1, *range(5, 200)]}, 2: 2, 300: 300, 301: 300, 400: 400}


def test_ranks_that_do_not_converge_raise(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "s long, d long, w double")
    with pytest.raises(RuntimeError):
        pagerank(edges, "s", "d", "w", tol=0.0, max_iter=2)
