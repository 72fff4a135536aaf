"""Ingest: export CSV files to the bronze table, with clean names and a frozen per-row run id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.operators.columns import normalize_headers, rename_columns, with_row_id
from flatbed.plans.flatten import spread
from flatbed.session import default_cores, scratch_path
from flatbed.sources import exports as X
from flatbed.sources.parquet import parquet_overwrite, read_table

BRONZE_EXPORT_COLUMNS = ["client_key", "names", "mail", "address", "account_created_at", "transactions",
                         "account_created_at6", "updated_at"]


def export_records(lines: DataFrame, header: Sequence[str] | None = None,
                   expected: Sequence[str] = X.EXPORT_HEADER, check_headers: bool = True,
                   cores: int | None = None, keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Typed records of every data line, with ``file_id`` and ``line_no``; repeated lines stay.

    Columns are named by the expected header. A file with another header, or none, stops the job
    (:class:`~flatbed.sources.exports.HeaderMismatch`), as its cells would land in the wrong columns.
    The check reads only line 0 of each file and the file ids; with ``cores``, a small set of
    data lines is spread over the cores before parsing.
    """
    header = list(header or expected)
    data = X.data_lines(lines)
    if check_headers:
        X.require_headers(lines, expected)
    if cores:
        data = spread(data, cores)
    raw = X.csv_scan_lines(data, header, keep)
    named = rename_columns(normalize_headers(raw), X.EXPORT_RENAMES)
    return X.apply_types(named, X.EXPORT_TYPES | {"account_created_at": "timestamp"})


def ingest_raw_export(lines: DataFrame, keep_source: bool = False, run_id: str | None = None,
                      key: str | None = None, cores: int | None = None) -> DataFrame:
    """Bronze rows of every data line: normalised names, typed cells and ``runtime_id``."""
    records = export_records(lines, cores=cores)
    source = ["file_id", "line_no"] if keep_source else []
    return with_row_id(records.select(*source, *BRONZE_EXPORT_COLUMNS), "runtime_id", run_id, key)


def run_ingest_raw_export(spark: SparkSession, tables_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Ingest job: parse every export file, overwrite the bronze Parquet table, read it back.

    Reading back freezes ``runtime_id``, so every table derived later agrees on it.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    path = bronze_path or scratch_path(spark, "bronze")
    parquet_overwrite(ingest_raw_export(lines, cores=default_cores(spark)), path)
    return spark.read.parquet(path)


def run_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export files read as CSV with their header row, names and cells as written, typed."""
    lines = read_table(spark, tables_dir, "export_lines")
    header = X.raw_header(lines)
    raw = X.csv_scan_lines(lines, header, keep=())
    names = X.safe_column_names(header)
    from flatbed.functions.csvtext import normalize_name_text
    types = {n: X.EXPORT_TYPES[normalize_name_text(n)] for n in names if normalize_name_text(n) in X.EXPORT_TYPES}
    return X.apply_types(raw, types)


def run_normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV scan with names trimmed, lower-cased and spaces turned into underscores."""
    return normalize_headers(run_csv_scan(spark, tables_dir))


def run_rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised export columns with the first creation-time column renamed (absent names ignored)."""
    return rename_columns(run_normalize_headers(spark, tables_dir),
                          {"account_created_at4": "account_created_at", "created_on": "opened_at"})


def ingest_csv_files(spark: SparkSession, path: str, run_id: str | None = None, key: str | None = None) -> DataFrame:
    """Bronze rows from export CSV files on storage (one file per delivery, header row first).

    The same result as the line-table ingest. Every file's own header is checked: one with other
    columns, or the same in another order, stops the job before any row is read.
    """
    return ingest_raw_export(X.folder_lines(spark, path), run_id=run_id, key=key)


def ingest_multiline_export(spark: SparkSession, path: str, bronze_path: str) -> DataFrame:
    """Export CSV files whose quoted cells may hold line feeds to the bronze Parquet table, read back.

    Each record keeps the number of the physical line it starts on as ``first_line`` (the header is line 0).
    """
    records = X.join_record_lines(X.folder_lines(spark, path, line_end="\n"))
    bronze = export_records(records, keep=["line_no"]).select(F.col("line_no").alias("first_line"), *BRONZE_EXPORT_COLUMNS)
    parquet_overwrite(bronze, bronze_path)
    return spark.read.parquet(bronze_path)
