"""Bring stored client, address and transaction tables up to date by writing only the parts that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flatbed.plans.flatten import flatten_addresses, flatten_transactions
from flatbed.plans.schemas import ADDRESS_SCHEMA, CLIENT_FIELDS, CLIENT_SCHEMA, TRANSACTION_SCHEMA
from flatbed.session import checkpoint_root
from flatbed.sources.parquet import parquet_overwrite, path_exists

SCHEMAS = {name: StructType([StructField("client_key", LongType()), *schema.fields])
           for name, schema in (("client", CLIENT_SCHEMA), ("address", ADDRESS_SCHEMA), ("transaction", TRANSACTION_SCHEMA))}


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as stored below ``root``; empty if it was never written."""
    path = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].names)


def row_changes(target: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of which the tables hold different numbers, with ``copies``: how many more ``target`` has.

    NULL equals NULL. Equal rows cancel out one for one, in any order.
    """
    both = target.withColumn("copies", F.lit(1)).unionByName(stored.withColumn("copies", F.lit(-1)))
    return both.groupBy(*target.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def target_tables(versions: DataFrame) -> dict[str, DataFrame]:
    """The three tables of a full load of ``versions``, each with its ``client_key``."""
    keyed = versions.withColumn("_key", F.struct("client_key", "runtime_id"))
    return {"client": versions.select("client_key", *CLIENT_FIELDS),
            "address": flatten_addresses(keyed, "_key").select("_key.*", *ADDRESS_SCHEMA.names[1:]),
            "transaction": flatten_transactions(versions, ["client_key", "runtime_id"])}


def sync_tables(versions: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Make the tables below ``root`` hold what a full load of ``versions`` (one row per ``client_key``) would.

    A client keeps the ``runtime_id`` it was first stored with, and its address and transactions link to that. The
    tables are partitioned into ``buckets`` by client, and only buckets with a changed row are written, so
    choose enough of them for the size of the tables, and always the same number for one ``root``.
    Run again, also after a stop, it writes only what still differs.

    Returns ``(client_key, client_change, address_change, transactions_added, transactions_removed)``, where a change is
    'new', 'changed' or 'same'. Clients that ``versions`` lacks, or that have no key, are left as they are.
    """
    spark = versions.sparkSession
    checkpoint_root(spark)
    stored = {name: stored_table(spark, root, name) for name in SCHEMAS}
    known = stored["client"].select("client_key", F.col("runtime_id").alias("_stored_id"))
    # Frozen, as they come from tables that are written below.
    current = (versions.where(F.col("client_key").isNotNull()).join(known, "client_key", "left")
               .withColumns({"runtime_id": F.coalesce("_stored_id", "runtime_id"), "_new": F.col("_stored_id").isNull()})
               .drop("_stored_id").checkpoint(eager=True))
    target = target_tables(current)
    keys = current.select("client_key")
    changes = {name: row_changes(target[name], stored[name].join(keys, "client_key", "left_semi")).checkpoint(eager=True) for name in SCHEMAS}
    report = _report(current, changes).checkpoint(eager=True)

    bucket = F.pmod(F.xxhash64("client_key"), F.lit(buckets)).cast("int")
    for name in SCHEMAS:
        dirty = [r.b for r in changes[name].select(bucket.alias("b")).distinct().collect()]
        if dirty:
            absent = stored[name].join(keys, "client_key", "left_anti")
            rows = target[name].unionByName(absent).withColumn("bucket", bucket).where(F.col("bucket").isin(dirty)).checkpoint(eager=True)
            path = f"{root.rstrip('/')}/{name}"
            (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("bucket").parquet(path))
            # A bucket that lost its last row has nothing to write, which would leave its old rows.
            for emptied in set(dirty) - {r.bucket for r in rows.select("bucket").distinct().collect()}:
                parquet_overwrite(spark.createDataFrame([], SCHEMAS[name]), f"{path}/bucket={emptied}")
    return report


def _report(current: DataFrame, changes: dict[str, DataFrame]) -> DataFrame:
    rows = [df.select("client_key", F.lit(name).alias("table"), "copies") for name, df in changes.items()]
    copies, table = F.col("copies"), F.col("table")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when((table == "transaction") & (value > 0), value)), F.lit(0))
    changed = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("client_key").agg(
        F.bool_or(table == "client").alias("client"), F.bool_or(table == "address").alias("address"),
        total(copies).alias("added"), total(-copies).alias("removed"))

    def kind(name: str) -> Column:
        return F.when(F.col("_new"), "new").when(F.col(name), "changed").otherwise("same").alias(f"{name}_change")
    return current.select("client_key", "_new").join(changed, "client_key", "left").select(
        "client_key", kind("client"), kind("address"), *[F.coalesce(n, F.lit(0)).cast("long").alias(f"transactions_{n}") for n in ("added", "removed")])
