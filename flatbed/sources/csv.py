"""CSV files with a header row, read with Spark's CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Exports double the quote inside quoted cells ("" for "), so the escape is the quote itself.
DEFAULT_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read CSV files with a header row; quoted cells may hold commas and doubled quotes.

    Without ``schema`` the column types are inferred (one extra pass over the files); pass a
    schema, or ``inferSchema="false"`` to read text, to skip it on large inputs. Repeated header names get their position appended,
    as Spark's reader does. ``options`` override the defaults.
    """
    opts = {"inferSchema": "true"} | DEFAULT_OPTIONS | options
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
