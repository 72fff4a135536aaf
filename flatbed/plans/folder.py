"""From a folder of export CSV files to the bronze, address and transaction tables, with an outcome for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.operators.columns import with_row_id
from flatbed.operators.skew import skew_join
from flatbed.plans.flatten import flatten_addresses, flatten_transactions
from flatbed.plans.ingest import BRONZE_EXPORT_COLUMNS, export_records
from flatbed.session import default_cores
from flatbed.sources.exports import folder_lines, header_check
from flatbed.sources.parquet import parquet_overwrite


def normalize_csv_folder(spark: SparkSession, csv_path: str, bronze_path: str, address_path: str, transaction_path: str) -> DataFrame:
    """Load every file of ``csv_path`` whose header is the expected one; refuse the others.

    Returns one row per file: ``(file_name, status, bronze_rows, transaction_rows)`` with status 'loaded' or 'refused'. Each
    physical line after the header is one bronze row, blank and repeated ones too. A refused file
    stores nothing and changes no other file's rows; one without a single line has no outcome. The bronze table is written first, and the others
    are derived from what it holds.
    """
    lines = folder_lines(spark, csv_path)
    files = lines.select("file_id").distinct()
    accepted = header_check(lines).where("header_ok").select("file_id")
    records = export_records(skew_join(lines, accepted, "file_id", "left_semi"), check_headers=False, cores=default_cores(spark), keep=["file_id"])
    parquet_overwrite(with_row_id(records.select("file_id", *BRONZE_EXPORT_COLUMNS)), bronze_path)
    bronze = spark.read.parquet(bronze_path)
    parquet_overwrite(flatten_addresses(bronze), address_path)
    parquet_overwrite(flatten_transactions(bronze), transaction_path)

    elements = spark.read.parquet(transaction_path).groupBy("runtime_id").agg(F.count(F.lit(1)).alias("elements"))
    loaded = (skew_join(bronze.select("file_id", "runtime_id"), elements, "runtime_id", "left").groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("bronze_rows"), F.coalesce(F.sum("elements"), F.lit(0)).alias("transaction_rows")))
    outcome = files.join(accepted.withColumn("status", F.lit("loaded")), "file_id", "left").join(loaded, "file_id", "left")
    zero = F.lit(0).cast("long")
    return outcome.select(F.col("file_id").alias("file_name"), F.coalesce("status", F.lit("refused")).alias("status"),
                          F.coalesce("bronze_rows", zero).alias("bronze_rows"), F.coalesce("transaction_rows", zero).alias("transaction_rows"))
