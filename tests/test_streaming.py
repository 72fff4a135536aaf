"""Streaming jobs on small files written here: manifest check, restarts, watermark."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from flatbed.streaming import exports as SE

HEADER = '"Client Key"," Names ",Mail,Address,Account Created At,Transactions,Account Created At,Updated At'
# Made-up export lines.
LINE = '{k},N{k},m{k}@x,,2020-01-01 00:00:00,[],2020-01-01 00:00:00,2024-01-01 00:00:00'


def _write(folder, name, keys):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join([HEADER] + [LINE.format(k=k) for k in keys]) + "\n")


def test_ingest_stream_restarts_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="flatbed-stream-")
    landing, bronze, ckpt = (os.path.join(root, n) for n in ("landing", "bronze", "ckpt"))
    os.makedirs(landing)
    manifest = spark.createDataFrame([("a.csv", 1), ("b.csv", 2)], "file_name string, file_id long")
    _write(landing, "a.csv", [1, 2, 3])
    SE.start_export_ingest(spark, landing, manifest, bronze, ckpt).awaitTermination()
    _write(landing, "b.csv", [4, 5])
    SE.start_export_ingest(spark, landing, manifest, bronze, ckpt).awaitTermination()
    SE.start_export_ingest(spark, landing, manifest, bronze, ckpt).awaitTermination()
    rows = spark.read.parquet(bronze).collect()
    assert sorted((r.file_id, r.client_key) for r in rows) == [(1, 1), (1, 2), (1, 3), (2, 4), (2, 5)]
    assert len({r.runtime_id for r in rows}) == 5


def test_a_large_file_is_read_in_splits(spark):
    root = tempfile.mkdtemp(prefix="flatbed-stream-")
    landing, loaded, bad, ckpt = (os.path.join(root, n) for n in ("landing", "loaded", "bad", "ckpt"))
    os.makedirs(landing)
    lines = [HEADER, *(LINE.format(k=k) if k % 7 else f'{k},"open' for k in range(1, 2000))]
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(os.path.join(landing, name), "w", newline="") as fh:
            fh.write(end.join(lines) + end)
    manifest = spark.createDataFrame([("a.csv", 1), ("b.csv", 2)], "file_name string, file_id long")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        SE.start_quarantine_lines(spark, landing, manifest, loaded, bad, ckpt).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_id, r.line_no, r.line) for path in (loaded, bad) for r in spark.read.parquet(path).collect()}
    assert got == {(f, i, x) for f in (1, 2) for i, x in enumerate(lines) if i}
    assert spark.read.parquet(bad).count() == 2 * (1999 // 7)


def test_unlisted_file_stops_the_stream(spark):
    root = tempfile.mkdtemp(prefix="flatbed-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _write(landing, "stray.csv", [9])
    manifest = spark.createDataFrame([("a.csv", 1)], "file_name string, file_id long")
    q = SE.start_export_ingest(spark, landing, manifest, os.path.join(root, "bronze"), os.path.join(root, "ckpt"))
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
