"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of ``df``'s rows: at most ``1 / share`` values.

    One partial aggregation of the key column; only keys above the share reach the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    return [r[0] for r in counts.where(F.col("_n") >= F.lit(share * total)).select(key).collect()]


def skew_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner", right_on: str | None = None) -> DataFrame:
    """``left.join(right, on, how)`` whose hot keys adaptive execution can split over many tasks.

    Spark splits a skewed partition only if both sides were shuffled for the join itself; a side
    that is already grouped by the key would skip that shuffle. So the key's hash joins as a
    second key, by which neither side is grouped. ``right_on`` names the key on the right side
    if it differs; the result has the left side's key only. ``right`` may derive from ``left``.
    """
    if right_on and right_on != on:
        right = right.withColumnRenamed(right_on, on)
    return (left.withColumn("_hash", F.xxhash64(on))
                .join(right.withColumn("_hash", F.xxhash64(on)), [on, "_hash"], how).drop("_hash"))
