"""Releases: tables that belong together, published in one step and kept for readers already under way.

A release's tables lie in a folder of their own, which is never written again. Only an empty marker file
makes it readable, and creating one file is a single step on any file system. So a load that stops
midway leaves the current release as it was, and nobody sees tables of two loads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flatbed.sources.parquet import file_system


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, path = file_system(spark, folder)
    return sorted(int(f.getPath().getName()) for f in fs.listStatus(path)) if fs.exists(path) else []


def _mark(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, p = file_system(spark, path)
    fs.create(p, False).close()


def _table_path(root: str, number: int, table: str) -> str:
    return f"{root.rstrip('/')}/tables/{number}/{table}"


def release_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Write all ``tables``, then release them together; returns the release's number.

    The number is claimed first, so two loads at the same time write to different folders (the second to
    claim a number fails before it writes). A stopped load's number is not used again.
    """
    number = max(_numbers(spark, f"{root}/started"), default=0) + 1
    _mark(spark, f"{root}/started/{number}")
    for name, df in tables.items():
        df.write.parquet(_table_path(root, number, name))
    _mark(spark, f"{root}/released/{number}")
    return number


def releases(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the releases that can be read; the last one is current."""
    return _numbers(spark, f"{root}/released")


def read_release(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """All tables of one release by name: the current one, or ``number``.

    The release is chosen once for all tables. What was read stays readable after the next release.
    """
    known = releases(spark, root)
    if not known or number not in (None, *known):
        raise LookupError(f"no release {'yet' if number is None else number} in {root}")
    number = known[-1] if number is None else number
    fs, folder = file_system(spark, _table_path(root, number, ""))
    names = sorted(f.getPath().getName() for f in fs.listStatus(folder))
    return {name: spark.read.parquet(_table_path(root, number, name)) for name in names}
