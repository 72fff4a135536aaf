"""Erase clients from the stored tables, with every mention of them in other clients' transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.operators.skew import skew_join
from flatbed.plans.flatten import flatten_addresses, flatten_transactions
from flatbed.session import scratch_path
from flatbed.sources.parquet import parquet_overwrite

# A party's name in a transaction: 'C' and the client key, not part of a longer word or number.
MENTION = r"(?<![A-Za-z0-9])C[0-9]+(?![A-Za-z0-9])"
ERASED = "erased"


def erase_clients(bronze: DataFrame, clients: DataFrame) -> DataFrame:
    """``bronze`` without the rows of ``clients`` (``client_key``) and with their mentions replaced by 'erased'.

    Adds ``erased_mentions``, the replacements in the row. Text is searched as written, also where it is cut off, and
    all of it but the mentions stays. Rows are told apart by ``runtime_id``.
    """
    keys = clients.where(F.col("client_key").isNotNull()).select("client_key").distinct()
    rest = skew_join(bronze, keys, "client_key", "left_anti")
    found = F.regexp_extract_all("transactions", F.lit(MENTION), F.lit(0))
    mentions = rest.select("runtime_id", F.explode(F.array_distinct(found)).alias("mention"))
    named = keys.select(F.concat(F.lit("C"), F.col("client_key").cast("string")).alias("mention"))
    # A cell's own mentions, so the set is no larger than the cell.
    erased = skew_join(mentions, named, "mention", "left_semi").groupBy("runtime_id").agg(F.collect_set("mention").alias("_erased"))

    marked = rest.join(erased, "runtime_id", "left")
    between = F.split("transactions", MENTION)
    kept = F.transform(found, lambda m: F.when(F.array_contains("_erased", m), ERASED).otherwise(m))
    text = F.array_join(F.zip_with(between, kept, lambda b, m: F.concat(b, F.coalesce(m, F.lit("")))), "")
    count = F.size(F.filter(found, lambda m: F.array_contains("_erased", m)))
    touched = F.col("_erased").isNotNull()
    return marked.select(*[F.when(touched, text).otherwise(F.col(c)).alias(c) if c == "transactions" else c for c in bronze.columns],
                         F.when(touched, count).otherwise(0).cast("long").alias("erased_mentions"))


def erase_from_tables(spark: SparkSession, clients: DataFrame, bronze_path: str, address_path: str, transaction_path: str) -> DataFrame:
    """Replace the stored bronze table by what :func:`erase_clients` leaves, and derive the other two from that.

    The remaining rows are written to a working table first and returned from there, so they are whole somewhere if the
    job stops while it replaces a table. No table keeps an older version beside it.
    """
    stage = scratch_path(spark, "erased")
    erase_clients(spark.read.parquet(bronze_path), clients).write.parquet(stage)
    remaining = spark.read.parquet(stage)
    parquet_overwrite(remaining.drop("erased_mentions"), bronze_path)
    parquet_overwrite(flatten_addresses(remaining), address_path)
    parquet_overwrite(flatten_transactions(remaining), transaction_path)
    return remaining
