"""Running values along a key's rows, computed range by range instead of one key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatbed.session import checkpoint_root


def _large_keys(df: DataFrame, key: str, partitions: int) -> list:
    """Keys with over a quarter of the rows that a partition has on average: fewer than four for each partition."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.where(F.col("_rows") > df.count() / (4 * partitions)).select(key).collect()]


def with_running(df: DataFrame, key: str, order: Sequence[str], sums: Mapping[str, str] | None = None,
                 greatest: Mapping[str, str] | None = None, partitions: int | None = None, many_keys: bool = False) -> DataFrame:
    """``df`` plus running sums and running greatest values within ``key``, in ``order``.

    ``sums`` and ``greatest`` map each new column to the column it runs over; NULLs are skipped.
    A row's value covers every row of its key that comes no later, so rows at the same place
    share one value. To carry the last known state forward, take the greatest of a struct that
    begins with the time.

    Rows are range-partitioned by key and order, so a key with a large share of the rows spreads
    over many tasks. Values run within each range; what a key brings along from its earlier ranges
    is added afterwards. Only the first key of a range can have begun before it, so those carried
    values are one row a range at most, and are broadcast. Rows equal in key and order stay in
    one range.

    That moves every row twice. With ``many_keys``, most keys are expected to be small: their rows are gathered by key,
    which moves them once, and only keys too large for that are spread over ranges.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    runs = [(name, col, F.sum) for name, col in (sums or {}).items()]
    runs += [(name, col, F.max) for name, col in (greatest or {}).items()]
    if many_keys:
        # Stored, as its rows are counted before they are moved.
        df = df.checkpoint(eager=True)
        large = _large_keys(df, key, n)
        is_large = F.when(F.col(key).isNull(), F.lit(None in large)).otherwise(F.col(key).isin([k for k in large if k is not None]))
        whole = Window.partitionBy(key).orderBy(*order)
        small = df.where(~is_large).repartition(n, key).select("*", *[f(col).over(whole).alias(name) for name, col, f in runs])
        return small.unionByName(with_running(df.where(is_large), key, order, sums, greatest, n)) if large else small

    # Frozen, so that a lost executor can't draw other range bounds halfway.
    ranged = df.repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    # A task for each range: dealt by a hash, several ranges would meet in one task while others stay idle.
    within = Window.partitionBy(key, "_range").orderBy(*order)
    dealt = ranged.repartitionById(n, "_range")
    local = dealt.select(F.struct(key, "_range").alias("_at"), "*", *[f(col).over(within).alias(name) for name, col, f in runs])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(key, "_range").agg(*[f(col).alias(name) for name, col, f in runs])
                     .select(F.struct(key, "_range").alias("_at"), F.count(F.lit(1)).over(earlier).alias("_ranges"),
                             *[f(name).over(earlier).alias(f"_before_{name}") for name, _, f in runs])
                     .where("_ranges > 0"))
    joined = local.join(F.broadcast(carried), "_at", "left")

    def total(name: str, f) -> Column:
        here, before = F.col(name), F.col(f"_before_{name}")
        both = F.greatest(here, before) if f is F.max else F.coalesce(here + before, here, before)
        return both.cast(local.schema[name].dataType).alias(name)
    return joined.select(*df.columns, *[total(name, f) for name, _, f in runs])
