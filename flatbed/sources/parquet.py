"""Parquet datasets: pruned scans, overwrite and atomic replacement."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet dataset keeping only ``columns``; only those are read from storage."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name`` of a folder of Parquet tables."""
    return parquet_scan(spark, table_path(tables_dir, name), columns)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet dataset, replacing what the folder held."""
    df.write.mode("overwrite").parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _sibling(path: str, tag: str) -> str:
    """A hidden sibling of ``path`` (leading '.'), which Spark's file listing skips."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{tag}-{uuid.uuid4().hex}-{name}"


def replace_atomically(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a hidden staging folder beside ``path``, then swap it in by renames.

    Readers of ``path`` (or of a parent folder holding it as a partition) see the old table or
    the new one, never a half-written folder. The old table is kept beside it as a hidden
    ``.retired-<id>-<name>`` folder (for rollback; its owner removes it), and the result is
    read back from ``path``, so later steps see frozen values.
    """
    staging = _sibling(path, "staging")
    df.write.parquet(staging)
    jvm = spark.sparkContext._jvm
    fs, target = file_system(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(target):
        retired = jvm.org.apache.hadoop.fs.Path(_sibling(path, "retired"))
        if not fs.rename(target, retired):
            raise OSError(f"could not retire {path}")
        if not fs.rename(staged, target):
            fs.rename(retired, target)
            raise OSError(f"could not commit {path}")
    elif not fs.rename(staged, target):
        raise OSError(f"could not commit {path}")
    return spark.read.parquet(path)
