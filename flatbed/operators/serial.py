"""Dense serial ids (1, 2, 3, ...) in an explicit order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its partition in the low 33 bits


def with_serial_id(df: DataFrame, order_by: Sequence[Column | str], name: str = "id", start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` counting up from ``start`` in ``order_by`` order, gap-free over the whole table.

    The rows are range-partitioned and sorted (a distributed sort), each row records its
    partition and position, and that sorted table is checkpointed to reliable storage so a
    recomputation after a lost executor cannot re-sample different range bounds. One small
    aggregation then counts rows per partition; the prefix sums (one number per partition)
    become a literal array that offsets each row's position. ``order_by`` must be unique for a
    repeatable numbering. ``partitions`` defaults to the session's shuffle partition count
    (sized for the cluster), so each sorted range stays a normal shuffle partition.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranked = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    frozen = ranked.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = {r["p"]: r["n"] for r in frozen.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int")) if offsets \
        else F.lit(0).cast("bigint")
    return frozen.select((offset + local + F.lit(start)).cast("bigint").alias(name), *df.columns)
