"""The client, address and transaction tables of one bronze table, released together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.plans.flatten import flatten_addresses, flatten_transactions
from flatbed.plans.schemas import CLIENT_FIELDS
from flatbed.sources.releases import read_release, release_tables, releases


def output_tables(bronze: DataFrame) -> dict[str, DataFrame]:
    """The three output tables, all derived from the same bronze rows."""
    return {"client": bronze.select(*CLIENT_FIELDS), "address": flatten_addresses(bronze), "transaction": flatten_transactions(bronze)}


def release_output_tables(spark: SparkSession, bronze: DataFrame, root: str) -> int:
    """Write the output tables of ``bronze`` below ``root`` and make them current in one step; returns the release's number."""
    return release_tables(spark, root, output_tables(bronze))


def release_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table in each readable release: ``(release_no, table_name, row_count, is_current)``."""
    known = releases(spark, root)
    counts = [df.agg(F.lit(number).alias("release_no"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                     F.lit(number == known[-1]).alias("is_current"))
              for number in known for name, df in read_release(spark, root, number).items()]
    if not counts:
        return spark.createDataFrame([], "release_no int, table_name string, row_count bigint, is_current boolean")
    return reduce(DataFrame.unionByName, counts)
