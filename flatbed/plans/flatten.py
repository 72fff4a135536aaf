"""Flatten the nested cells of the bronze table into the address and transaction tables.

Both are one projection over the bronze scan (plus one generator for transactions): no
shuffle, no Python. Each address cell gives exactly one row; each transaction list gives one
row per element, and none when the list is NULL, empty or does not parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions import literal as L
from flatbed.functions.amounts import amount_value
from flatbed.functions.temporal import parse_loose_timestamp
from flatbed.operators.columns import empty_to_null
from flatbed.operators.contracts import require_schema
from flatbed.operators.records import DATE_KEY_PATTERN, explode_records
from flatbed.plans.schemas import ADDRESS_SCHEMA, TRANSACTION_SCHEMA
from flatbed.session import default_cores, scratch_path
from flatbed.sources.parquet import parquet_overwrite, read_table

ADDRESS_ENVELOPE = "address"
POST_CODE_KEYS = ("post_code", "post code")


def spread(df: DataFrame, cores: int, per_core: int = 2) -> DataFrame:
    """Give a small input at least ``per_core`` partitions per core before heavy parsing.

    Large inputs already have more partitions than that and are left alone (never merged).
    """
    target = per_core * cores
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def address_record(address: Column) -> Column:
    """The address cell as a record, envelope removed: ``map<string,string>`` or NULL."""
    record = L.parse_literal_record(F.nullif(address, F.lit("")))
    return L.unwrap_record(record, ADDRESS_ENVELOPE, address)[1]


def address_columns(address: Column) -> dict[str, Column]:
    """street, city, post_code and country of an address cell; all NULL when it does not parse."""
    return address_fields(address_record(address))


def address_fields(rec: Column) -> dict[str, Column]:
    """The address table's columns (bar runtime_id) read from one parsed record."""
    primary, alternate = POST_CODE_KEYS
    post_code = F.when(F.map_contains_key(rec, primary), rec[primary]).otherwise(rec[alternate])
    return {"street": rec["street"], "city": rec["city"], "post_code": post_code, "country": rec["country"]}


def flatten_addresses(bronze: DataFrame, key: str = "runtime_id", col: str = "address") -> DataFrame:
    """One address row per bronze row, linked by ``key``.

    The record passes through a one-row generator, so that it is parsed once for all its fields.
    """
    records = bronze.select(key, F.explode(F.array(L.parse_literal_record(F.nullif(F.col(col), F.lit("")))))
                                  .alias("_record"), F.col(col).alias("_text"))
    inner = records.select(key, F.explode(F.array(L.unwrap_record(F.col("_record"), ADDRESS_ENVELOPE, "_text")[1])).alias("_inner"))
    return inner.select(key, *[c.alias(n) for n, c in address_fields(F.col("_inner")).items()])


def transaction_elements(bronze: DataFrame, keep: Sequence[str] = ("runtime_id",),
                         col: str = "transactions", outer: bool = False) -> DataFrame:
    """One row per transaction list element: ``keep`` columns, ``position`` and ``element`` (a map)."""
    return explode_records(bronze, L.parse_literal_list(F.nullif(F.col(col), F.lit(""))), keep, outer=outer)


def transaction_date_text(element: Column) -> Column:
    """Text of the element's date key, whatever its spelling."""
    return L.first_value_by_key(element, DATE_KEY_PATTERN)


def transaction_columns(element: Column) -> dict[str, Column]:
    """The transaction table's columns (bar runtime_id) read from one parsed element."""
    tt = L.parse_json_record(element["tt"])
    return {
        "client_from": tt["from"],
        "client_to": tt["to"],
        "amount": element["amount"],
        "transaction_date": parse_loose_timestamp(transaction_date_text(element)),
        "transaction_type": tt["t"],
    }


def flatten_transactions(bronze: DataFrame, keep: Sequence[str] = ("runtime_id",),
                         with_position: bool = False, with_amount_value: bool = False) -> DataFrame:
    """One row per transaction list element of each bronze row, linked by ``keep``.

    The list is parsed once, as the generator's input; each element's fields are then read
    in one generated projection. (Spark runs lambda functions such as ``transform`` without
    code generation, so per-element parsing stays outside them.) A filter on these fields is
    evaluated where it stands and again in the projection, so reports that drop rows with
    missing fields do it after aggregating, on aggregate outputs, where possible.
    """
    elements = transaction_elements(bronze, keep)
    cols = transaction_columns(F.col("element"))
    extra = [F.col("position")] if with_position else []
    if with_amount_value:
        extra.append(amount_value(F.col("element")["amount"]).alias("amount_value"))
    return elements.select(*keep, *extra, *[c.alias(n) for n, c in cols.items()])


def _bronze(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    bronze = read_table(spark, tables_dir, "client_bronze", columns)
    return spread(bronze, default_cores(spark))


def run_flatten_addresses(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Address job: check the address contract, overwrite the silver Parquet table, read it back."""
    bronze = _bronze(spark, tables_dir, ["runtime_id", "address"])
    out = require_schema(flatten_addresses(empty_to_null(bronze, ["address"])), ADDRESS_SCHEMA)
    path = output_path or scratch_path(spark, "address")
    parquet_overwrite(out, path)
    return spark.read.parquet(path)


def run_flatten_transactions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Transaction job: check the transaction contract, overwrite the silver table, read it back."""
    bronze = _bronze(spark, tables_dir, ["runtime_id", "transactions"])
    out = require_schema(flatten_transactions(bronze), TRANSACTION_SCHEMA)
    path = output_path or scratch_path(spark, "transaction")
    parquet_overwrite(out, path)
    return spark.read.parquet(path)
