"""Export files arriving in a landing folder, ingested and split as they come."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatbed.operators.columns import row_id
from flatbed.operators.skew import skew_join
from flatbed.plans.ingest import export_records
from flatbed.session import scratch_path
from flatbed.sources import exports as X


def export_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_name, start, line)`` from CSV files landing in ``landing``.

    A file's lines all come in one batch, but a large file is read in splits by several tasks;
    ``start`` is where the line's split begins. :func:`batch_lines` numbers them.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
                                       F.regexp_replace("value", r"\r\z", "").alias("line"))


def batch_lines(batch: DataFrame, manifest: DataFrame, stage: str) -> DataFrame:
    """The files of one batch as a line table ``(file_id, line_no, line)``, with their ids from the manifest.

    A file missing from the manifest stops the stream before anything of the batch is written. The batch is
    not committed, so after the manifest is completed a restart takes it again. An empty file has no lines.
    The lines are stored in ``stage`` first, so that every use of them sees the same numbers.
    """
    X.placed(batch).write.mode("overwrite").parquet(stage)
    stored = batch.sparkSession.read.parquet(stage)
    files = stored.select("file_name").distinct().join(manifest.select("file_name", "file_id"), "file_name", "left")
    unknown = [r.file_name for r in files.where(F.col("file_id").isNull()).limit(20).collect()]
    if unknown:
        raise ValueError(f"export files missing from the manifest: {unknown}")
    numbered = X.number_lines(stored.withColumnRenamed("file_name", "file_id")).withColumnRenamed("file_id", "file_name")
    return skew_join(numbered, files, "file_name").select("file_id", "line_no", "line")


def _batch_rows(lines: DataFrame, batch_id: int, stamp: str) -> DataFrame:
    records = export_records(lines)
    rid = row_id(f"{stamp}_{batch_id}", "_seq")
    return (records.withColumn("_seq", F.monotonically_increasing_id())
                   .withColumn("runtime_id", rid)
                   .select("file_id", "client_key", "names", "mail", "address", "account_created_at", "transactions",
                           "account_created_at6", "updated_at", "runtime_id"))


def start_export_ingest(spark: SparkSession, landing: str, manifest: DataFrame, bronze_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest landing export files into the bronze folder, one sub-folder per batch.

    A replayed batch (after a stop between writing and committing) overwrites its own
    sub-folder, so every line lands once however often the stream is stopped and restarted.
    """
    stamp = str(int(time.time()))

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_rows(batch_lines(batch, manifest, scratch_path(spark, "stream_lines")), batch_id, stamp).write.mode("overwrite").parquet(f"{bronze_path}/batch={batch_id}")

    w = export_file_stream(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_quarantine_lines(spark: SparkSession, landing: str, manifest: DataFrame, loaded_path: str,
                           quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Split landing files into loadable lines and malformed lines (with their reason), by batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch_lines(batch, manifest, scratch_path(spark, "stream_lines"))
        X.malformed_lines(lines).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        X.loadable_lines(lines).write.mode("overwrite").parquet(f"{loaded_path}/batch={batch_id}")

    w = export_file_stream(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
