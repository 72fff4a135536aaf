"""Cell-level jobs over the bronze table: each shows one step of the flattening on whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions import literal as L
from flatbed.functions.temporal import parse_utc_timestamp, repair_datetime
from flatbed.operators import records as R
from flatbed.operators.columns import (bound_partitions, empty_to_null, select_fields, strip_spaces,
                                       with_child_id, with_row_id)
from flatbed.operators.serial import with_serial_id
from flatbed.plans.flatten import ADDRESS_ENVELOPE, transaction_date_text, transaction_elements
from flatbed.plans.reports import BRONZE_COLUMNS, bronze
from flatbed.plans.schemas import ADDRESS_FIELDS, CLIENT_FIELDS
from flatbed.session import default_cores, scratch_path
from flatbed.sources.parquet import parquet_overwrite, parquet_scan, read_table, table_path

POST_CODE_RENAME = {"post code": "post_code"}


def _elements(spark: SparkSession, tables_dir: str, outer: bool = False) -> DataFrame:
    return transaction_elements(bronze(spark, tables_dir, ["runtime_id", "transactions"]), ["runtime_id"], outer=outer)


def run_explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction list element: runtime_id, position and the amount text."""
    return _elements(spark, tables_dir).select("runtime_id", "position", F.col("element")["amount"].alias("amount"))


def run_explode_records_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As explode_records, plus one placeholder row for a list that is NULL, empty or malformed."""
    return _elements(spark, tables_dir, outer=True).select(
        "runtime_id", "position", F.col("element")["amount"].alias("amount"))


def run_with_child_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element with ``<runtime_id>_<position>`` as its own id."""
    return with_child_id(_elements(spark, tables_dir).select("runtime_id", "position")).select(
        "child_id", "runtime_id", "position")


def run_detach_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element split into its own fields and its nested ``tt`` record."""
    return R.detach_nested(_elements(spark, tables_dir), "element").select("runtime_id", "position", "fields", "tt")


def run_flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested ``tt`` record's fields lifted to client_from, client_to and transaction_type."""
    nested = _elements(spark, tables_dir).select("runtime_id", "position", R.nested_record(F.col("element")).alias("tt"))
    return R.flatten_fields(nested, ["runtime_id", "position"],
                            {"client_from": "tt.from", "client_to": "tt.to", "transaction_type": "tt.t"})


def run_unify_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date of each element under whichever spelling its key uses."""
    return _elements(spark, tables_dir).select("runtime_id", "position",
                                               transaction_date_text(F.col("element")).alias("transaction_date"))


def run_repair_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element dates rebuilt as ``yyyy-MM-dd HH:mm:ss[.fraction]``; other text unchanged."""
    return _elements(spark, tables_dir).select(
        "runtime_id", "position", repair_datetime(transaction_date_text(F.col("element"))).alias("transaction_date"))


def run_parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired element dates parsed as UTC timestamps; NULL when they do not fit."""
    return _elements(spark, tables_dir).select(
        "runtime_id", "position",
        parse_utc_timestamp(repair_datetime(transaction_date_text(F.col("element")))).alias("transaction_date"))


def run_parse_record_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transactions cell as an array of typed records; NULL when malformed."""
    df = bronze(spark, tables_dir, ["runtime_id", "transactions"])
    return R.parse_record_list(df, "transactions").select("runtime_id", "transactions")


def run_parse_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address cell as a typed record (envelope removed, post code key renamed)."""
    df = bronze(spark, tables_dir, ["runtime_id", "address"])
    return R.parse_record(df, "address", ADDRESS_FIELDS, wrapper=ADDRESS_ENVELOPE,
                          renames=POST_CODE_RENAME).select("runtime_id", "address")


def run_rename_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address record's keys with 'post code' renamed to 'post_code'."""
    df = bronze(spark, tables_dir, ["runtime_id", "address"])
    return R.rename_keys(df, "address", POST_CODE_RENAME, wrapper=ADDRESS_ENVELOPE).select("runtime_id", "fields")


def run_unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each address cell is wrapped under 'address', and its inner keys."""
    df = bronze(spark, tables_dir, ["runtime_id", "address"])
    return R.unwrap_envelope(df, "address", ADDRESS_ENVELOPE).select("runtime_id", "wrapped", "inner_keys")


def run_literal_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address cell as strict compact JSON; NULL when it is not a record."""
    df = bronze(spark, tables_dir, ["runtime_id", "address"])
    is_record = L.parse_literal_record(F.col("address")).isNotNull()
    return df.select("runtime_id", F.when(is_record, L.literal_to_json(F.col("address"))).alias("json"))


def run_quote_bare_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address cell with bare numeric codes quoted."""
    df = bronze(spark, tables_dir, ["runtime_id", "address"])
    return R.quote_bare_codes(df, "address").select("runtime_id", "address")


def run_strip_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and mails with every plain space removed."""
    df = read_table(spark, tables_dir, "client_bronze", ["runtime_id", "names", "mail"])
    return strip_spaces(df, ["names", "mail"])


def run_empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and transactions cells with exactly '' turned into NULL."""
    df = read_table(spark, tables_dir, "client_bronze", ["runtime_id", "address", "transactions"])
    return empty_to_null(df, ["address", "transactions"])


def run_select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four client columns of every bronze row."""
    return select_fields(read_table(spark, tables_dir, "client_bronze"), CLIENT_FIELDS)


def run_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only runtime_id and transactions, read from storage."""
    return parquet_scan(spark, table_path(tables_dir, "client_bronze"), ["runtime_id", "transactions"])


def run_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bronze table twice to one folder in overwrite mode and read the folder back."""
    df = read_table(spark, tables_dir, "client_bronze", BRONZE_COLUMNS)
    path = scratch_path(spark, "overwrite")
    parquet_overwrite(df, path)
    parquet_overwrite(df, path)
    return spark.read.parquet(path)


def run_with_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row with a fresh ``<epoch seconds>_<integer>`` row id."""
    return with_row_id(read_table(spark, tables_dir, "client_bronze", BRONZE_COLUMNS), "row_id")


def run_bound_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table with its partition count held between 2 and 4 times the cores."""
    return bound_partitions(read_table(spark, tables_dir, "client_bronze", BRONZE_COLUMNS), default_cores(spark))


def run_with_serial_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows numbered 1..N by updated_at, then runtime_id."""
    df = read_table(spark, tables_dir, "client_bronze", ["runtime_id", "client_key", "updated_at"])
    return with_serial_id(df, ["updated_at", "runtime_id"])


# ---------------------------------------------------------------- expected-result SQL (DuckDB) for tests

SELECT_FIELDS_SQL = "SELECT runtime_id, names, mail, account_created_at FROM client_bronze"
PARQUET_SCAN_SQL = "SELECT runtime_id, transactions FROM client_bronze"
BRONZE_COPY_SQL = """SELECT client_key, names, mail, address, account_created_at, transactions, updated_at, runtime_id
FROM client_bronze"""
STRIP_SPACES_SQL = "SELECT runtime_id, replace(names, ' ', '') AS names, replace(mail, ' ', '') AS mail FROM client_bronze"
EMPTY_TO_NULL_SQL = """SELECT runtime_id, nullif(address, '') AS address, nullif(transactions, '') AS transactions
FROM client_bronze"""
WITH_SERIAL_ID_SQL = """SELECT row_number() OVER (ORDER BY updated_at, runtime_id) AS id, runtime_id, client_key, updated_at
FROM client_bronze"""
