"""Jobs over delivered export files: header checks, quarantine, reconciliation, dedupe, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions import literal as L
from flatbed.operators.columns import row_id
from flatbed.operators.skew import skew_join
from flatbed.operators.versions import latest_versions
from flatbed.plans.flatten import spread
from flatbed.plans.ingest import export_records, ingest_raw_export
from flatbed.plans.reports import BRONZE_COLUMNS, list_count
from flatbed.session import default_cores, scratch_path
from flatbed.sources import exports as X
from flatbed.sources.parquet import parquet_overwrite, read_table, replace_atomically

MERGED_COLUMNS = ["client_key", "names", "mail", "address", "account_created_at", "transactions", "updated_at"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def run_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header cell count and whether it is the expected header."""
    return X.header_check(read_table(spark, tables_dir, "export_lines"))


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable data lines, malformed data lines with their reason)."""
    return X.loadable_lines(lines), X.malformed_lines(lines)


def run_quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write malformed lines (text and reason) to a quarantine table and ingest only the rest."""
    lines = _lines(spark, tables_dir)
    loadable, malformed = quarantine_split(spread(lines, default_cores(spark)))
    quarantine_path = scratch_path(spark, "quarantine")
    parquet_overwrite(malformed, quarantine_path)
    headers = lines.where(F.col("line_no") == 0)
    parquet_overwrite(ingest_raw_export(loadable.unionByName(headers)), scratch_path(spark, "bronze"))
    return spark.read.parquet(quarantine_path).select("file_id", "line_no", "reason")


def manifest_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared against delivered data lines per file, for files in either table."""
    delivered = lines.groupBy("file_id").agg(
        F.sum(F.when(F.col("line_no") >= 1, 1).otherwise(0)).cast("bigint").alias("delivered_rows"),
        F.max(F.col("line_no") == 0).alias("has_header"))
    joined = files.select("file_id", "declared_rows").join(delivered, "file_id", "full_outer")
    return joined.select(
        "file_id", "declared_rows",
        F.coalesce("delivered_rows", F.lit(0)).cast("bigint").alias("delivered_rows"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce(F.col("declared_rows") == F.col("delivered_rows"), F.lit(False)).alias("matches"))


def run_manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each file's declared record count with the lines delivered."""
    return manifest_reconciliation(read_table(spark, tables_dir, "export_files"),
                                   read_table(spark, tables_dir, "export_lines", ["file_id", "line_no"]))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """First delivery (smallest file_id, then line_no) of each distinct data line text."""
    first = X.data_lines(lines).groupBy("line").agg(F.min(F.struct("file_id", "line_no")).alias("f"))
    return first.select("f.file_id", "f.line_no", "line")


def run_dedupe_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines delivered more than once, kept once."""
    return dedupe_lines(_lines(spark, tables_dir))


def export_file_stats(lines: DataFrame, cores: int | None = None) -> DataFrame:
    """Per file: data lines, distinct clients, lines repeating an earlier line, list elements.

    Lines are first grouped by (file, text): equal texts parse equally, so each distinct line
    is summarised once and its text leaves the plan there. The per-file totals then come from
    those small rows, with no second pass over the text.
    """
    records = export_records(lines, check_headers=False, cores=cores, keep=("file_id", "line_no", "line"))
    elements = list_count(L.parse_literal_list(F.nullif(F.col("transactions"), F.lit(""))))
    by_text = (records.groupBy("file_id", "line")
                      .agg(F.count(F.lit(1)).alias("n"), F.max("client_key").alias("client_key"),
                           F.max(elements).alias("elements")))
    return by_text.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("data_rows"),
        F.count_distinct("client_key").alias("distinct_clients"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        F.sum(F.col("n") * F.col("elements")).cast("bigint").alias("transaction_elements"))


def run_export_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each delivered export file."""
    return export_file_stats(_lines(spark, tables_dir), default_cores(spark))


def late_export_records(records: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Export records older than the newest stored version of the same client.

    The stored side is first reduced to one row per client.
    """
    stored = bronze_df.groupBy("client_key").agg(F.max("updated_at").alias("stored_updated_at"))
    # A NULL updated_at never compares as earlier, so the join condition drops it.
    return (skew_join(records, stored, "client_key")
                   .where(F.col("updated_at") < F.col("stored_updated_at"))
                   .select("file_id", "line_no", "client_key", "updated_at", "stored_updated_at"))


def run_late_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records that arrived after a newer version of the client was stored."""
    records = export_records(_lines(spark, tables_dir), cores=default_cores(spark)).select(
        "file_id", "line_no", "client_key", "updated_at")
    stored = read_table(spark, tables_dir, "client_bronze", ["client_key", "updated_at"])
    return late_export_records(records, stored)


def merge_candidates(bronze_df: DataFrame, records: DataFrame, files: DataFrame) -> DataFrame:
    """Bronze rows and export records in one shape, with the fields that rank them."""
    b = bronze_df.select(*MERGED_COLUMNS, "runtime_id", F.lit("bronze").alias("source"),
                         F.lit(0).alias("source_rank"), F.lit(None).cast("timestamp").alias("exported_at"),
                         F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("bigint").alias("line_no"))
    e = (records.join(files.select("file_id", "exported_at"), "file_id", "left")
                .select(*MERGED_COLUMNS, F.lit(None).cast("string").alias("runtime_id"), F.lit("export").alias("source"),
                        F.lit(1).alias("source_rank"), "exported_at", "file_id", "line_no"))
    return b.unionByName(e)


def merge_client_versions(bronze_df: DataFrame, records: DataFrame, files: DataFrame) -> DataFrame:
    """Newest version per client over stored and exported versions; exports win ties.

    Ranking is the greatest ``(updated_at, source_rank, exported_at, file_id, line_no,
    runtime_id)``, NULL lowest, picked by a partial aggregation. A late export older than the
    stored version never replaces it. Winning exports get a fresh ``runtime_id``.
    """
    cands = merge_candidates(bronze_df, records, files)
    best = latest_versions(cands, "client_key",
                           ["updated_at", "source_rank", "exported_at", "file_id", "line_no", "runtime_id"],
                           skip_null_key=True)
    return best.select(*MERGED_COLUMNS, "source",
                       F.coalesce(F.col("runtime_id"), row_id()).alias("runtime_id"))


def run_merge_client_versions(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Upsert exported client versions into the bronze state and replace it atomically."""
    records = export_records(_lines(spark, tables_dir), cores=default_cores(spark))
    merged = merge_client_versions(read_table(spark, tables_dir, "client_bronze", BRONZE_COLUMNS), records,
                                   read_table(spark, tables_dir, "export_files"))
    path = state_path or scratch_path(spark, "bronze_state")
    return replace_atomically(spark, merged, path).select(*MERGED_COLUMNS, "source")


# ---------------------------------------------------------------- expected-result SQL (DuckDB) for tests

MANIFEST_RECONCILIATION_SQL = """
WITH d AS (SELECT file_id, sum(CASE WHEN line_no >= 1 THEN 1 ELSE 0 END) AS delivered_rows,
                  bool_or(line_no = 0) AS has_header
           FROM export_lines GROUP BY file_id)
SELECT coalesce(f.file_id, d.file_id) AS file_id, f.declared_rows,
       CAST(coalesce(d.delivered_rows, 0) AS BIGINT) AS delivered_rows,
       coalesce(d.has_header, false) AS has_header,
       coalesce(f.declared_rows = d.delivered_rows, false) AS matches
FROM export_files f FULL OUTER JOIN d ON f.file_id = d.file_id
"""

DEDUPE_EXPORT_LINES_SQL = """
SELECT file_id, line_no, line
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_id, line_no) AS rn
      FROM export_lines WHERE line_no >= 1)
WHERE rn = 1
"""

QUARANTINE_MALFORMED_LINES_SQL = """
WITH d AS (SELECT file_id, line_no, regexp_replace(line, '"([^"]|"")*"', '', 'g') AS outside
           FROM export_lines WHERE line_no >= 1)
SELECT file_id, line_no, CASE WHEN outside LIKE '%"%' THEN 'open_quote' ELSE 'cell_count' END AS reason
FROM d
WHERE outside LIKE '%"%' OR length(outside) - length(replace(outside, ',', '')) + 1 <> 8
"""
