"""Projections, renames, row ids and partition sizing."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed.functions.csvtext import normalize_name_text


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim each column name, lower-case it and turn each space into ``_``."""
    return df.toDF(*[normalize_name_text(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names that are absent are ignored, order is kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_fields(df: DataFrame, fields: Sequence[str] | str) -> DataFrame:
    """Project a configured list of columns, or every column for ``"*"``."""
    if fields == "*" or list(fields) == ["*"]:
        return df.select("*")
    return df.select(*fields)


def empty_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn cells equal to exactly ``''`` into NULL in ``cols``; everything else stays."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def strip_spaces(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove every U+0020 from ``cols``, inside values too; other white space stays."""
    return df.withColumns({c: F.replace(F.col(c), F.lit(" "), F.lit("")) for c in cols})


def row_id(run_id: str | None = None, key: str | None = None) -> Column:
    """Row id column.

    Default: ``<epoch seconds now>_<64-bit id>``: one stamp for the run, distinct on every row,
    neither dense nor repeatable. With ``run_id`` and ``key``: ``<run_id>_<key>``, repeatable.
    Write the table before deriving other tables from it, so the ids are frozen.
    """
    if (run_id is None) != (key is None):
        raise ValueError("run_id and key go together")
    if run_id is not None:
        return F.concat_ws("_", F.lit(run_id), F.col(key).cast("string"))
    stamp = str(int(time.time()))
    return F.concat_ws("_", F.lit(stamp), F.monotonically_increasing_id().cast("string"))


def with_row_id(df: DataFrame, name: str = "runtime_id", run_id: str | None = None,
                key: str | None = None) -> DataFrame:
    """Add a string row id column ``name`` (see :func:`row_id`)."""
    return df.withColumn(name, row_id(run_id, key))


def with_child_id(df: DataFrame, parent: str = "runtime_id", position: str = "position",
                  name: str = "child_id") -> DataFrame:
    """Give each exploded row ``<parent id>_<position>``."""
    return df.withColumn(name, F.concat_ws("_", F.col(parent), F.col(position).cast("string")))


def bound_partitions(df: DataFrame, cores: int, low: int = 2, high: int = 4) -> DataFrame:
    """Keep the partition count between ``low`` and ``high`` times ``cores``, bounds inclusive.

    Too few partitions are spread round-robin (a shuffle, so heavy parsing gets all cores);
    too many are merged without a shuffle. In range, the input is returned as it is. The upper
    bound makes partitions as large as the input divided by ``high * cores``, so the flatten
    jobs only ever apply the lower bound (see ``flatbed.plans.flatten.spread``).
    """
    n = df.rdd.getNumPartitions()
    if n < low * cores:
        return df.repartition(low * cores)
    if n > high * cores:
        return df.coalesce(high * cores)
    return df
