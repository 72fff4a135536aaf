"""Working tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatbed.operators.skew import skew_join
from flatbed.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts lineage, fixes generated values such as row numbers, survives lost executors, and later
    steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """``(row, doc)``: every input row whole, as a struct, with a unique row number.

    Row numbers tell repeated rows and repeated or null ids apart, and the struct keeps the
    input's column names clear of those that an operator adds.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), label)



def mark(docs: DataFrame) -> Column:
    """128 bits that equal rows of ``docs`` share, over all columns. It takes no column of type map."""
    values = [F.col(f"`{c}`") for c in docs.columns]
    nulls = F.array(*[v.isNull() for v in values])
    return F.struct(F.xxhash64(*values, nulls).alias("a"), F.xxhash64(F.lit(1), nulls, *values).alias("b"))


def repeated(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with every row left out or repeated as ``copies`` says: one row of (mark, copies) for each of its rows.

    Rows are known by their :func:`mark`, so no numbered copy of the table is written. Equal rows can't be
    told apart and needn't be: one of them stands for all their copies.
    """
    known = stored(copies.groupBy("mark").agg(F.count("*").alias("rows"), F.sum("copies").alias("copies")).where("copies > 0"), "copies")
    equal = stored(known.where("rows > 1"), "equal")
    marked = docs.select(F.struct("*").alias("doc"), mark(docs).alias("mark"))
    single = skew_join(marked, known.where("rows = 1").drop("rows"), "mark").select("doc", "copies")
    several = skew_join(marked, equal.drop("rows"), "mark").groupBy("mark").agg(F.first("doc").alias("doc"), F.first("copies").alias("copies"))
    both = single.unionByName(several.drop("mark"))
    return both.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def dense_numbers(table: DataFrame, group: str, place: str, name: str) -> DataFrame:
    """``table`` plus ``name``: numbers from 0 without gaps within each ``group``, in order of ``place``.

    ``place`` comes from ``monotonically_increasing_id`` in a stored table, so its upper bits name
    the partition a row was written from. Rows are numbered within a partition, and each partition's
    start is the sum of the counts before it: no task sees a whole group.
    """
    chunked = table.withColumn("_chunk", F.shiftright(place, 33))
    local = chunked.withColumn("_local", F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(place)))
    counts = chunked.groupBy(group, "_chunk").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.struct(group, "_chunk").alias("_key"),
                           F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    return (skew_join(local.withColumn("_key", F.struct(group, "_chunk")), starts, "_key")
            .withColumn(name, F.col("_start") + F.col("_local") - 1)
            .drop("_key", "_chunk", "_local", "_start"))
