"""Export files stored as a table of lines: ``(file_id, line_no, line)``, line 0 the header.

Each file is one CSV document. Lines are parsed one per row with Spark's own CSV parser
(``from_csv``), so a file of any size is read in parallel and a line cut inside a quoted cell
keeps the rest of the line as that cell and NULL for the later cells, as a CSV reader does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatbed.functions.csvtext import CSV_OPTIONS, cell_count, ends_in_open_quote, normalize_name, split_cells
from flatbed.functions.temporal import parse_utc_timestamp
from flatbed.operators.running import with_running
from flatbed.session import scratch_path

# The export header, normalised (trimmed, lower-cased, spaces to underscores), in file order.
EXPORT_HEADER = ("client_key", "names", "mail", "address", "account_created_at", "transactions",
                 "account_created_at", "updated_at")

# Column types of the export once its names are normalised; other columns stay text.
EXPORT_TYPES = {"client_key": "bigint", "account_created_at4": "timestamp",
                "account_created_at6": "timestamp", "updated_at": "timestamp"}

# The first of the repeated 'Account Created At' columns is the account's creation time.
EXPORT_RENAMES = {"account_created_at4": "account_created_at"}


def folder_lines(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """The CSV files below ``path`` as a line table: ``(file_id, line_no, line)``, with the file's name as its id.

    Without ``line_end``, a line feed, a carriage return or both end a line. Large files are read in splits by several tasks. The lines are stored once, so their numbers stay what they are.
    """
    stage = scratch_path(spark, "lines")
    placed(spark.read.text(path, lineSep=line_end).select(F.col("_metadata.file_name").alias("file_id"), F.col("_metadata.file_block_start").alias("start"),
                                        F.col("value").alias("line"))).write.parquet(stage)
    return number_lines(spark.read.parquet(stage))


def placed(lines: DataFrame) -> DataFrame:
    """Lines as just read from their files, with their ``place``, which rises by one within each split of a file."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 0: ``(file_id, start, place, line)`` becomes ``(file_id, line_no, line)``.

    ``start`` is where the line's split begins in its file. Each split moves on by the lines of the splits before it.
    """
    earlier = Window.partitionBy("file_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_id", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_id", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each split of a file (about 128 MB).
    return lines.join(F.broadcast(splits), ["file_id", "start"]).select("file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line")


class EndlessRecord(ValueError):
    """A record spans more lines than allowed, which a missing closing quote causes."""


def join_record_lines(lines: DataFrame, max_lines: int = 100_000) -> DataFrame:
    """Put records whose quoted cells hold line feeds together again: one row per record, numbered by its first line.

    A line starts a record if an even number of quotes stands before it in its file. Those are running
    counts, which are computed range by range, so a record may cross splits and a file may be larger than any
    machine. A record of more than ``max_lines`` lines raises :class:`EndlessRecord` before anything is gathered.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = with_running(lines.withColumn("_quotes", quotes), "file_id", ["line_no"], sums={"_so_far": "_quotes"})
    starts = counted.withColumn("_start", F.when((F.col("_so_far") - F.col("_quotes")) % 2 == 0, F.col("line_no"))).drop("_so_far", "_quotes")
    owned = with_running(starts, "file_id", ["line_no"], greatest={"_first": "_start"}).checkpoint(eager=True)
    longest = owned.where("_start is null").groupBy("file_id", "_first").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= max_lines).first()
    if longest:
        raise EndlessRecord(f"the record on line {longest['_first']} of {longest['file_id']} has more than {max_lines} lines")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (owned.groupBy("file_id", F.col("_first").alias("line_no")).agg(parts.alias("parts"))
                 .select("file_id", "line_no", F.array_join(F.col("parts.line"), "\n").alias("line")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only (line_no 1 and up)."""
    return lines.where(F.col("line_no") >= 1)


def safe_column_names(names: Sequence[str]) -> list[str]:
    """Make repeated header names unique as Spark's CSV reader does: append the position.

    Repeats are found ignoring case, and every copy gets its zero-based position appended.
    """
    lowered = [n.lower() for n in names]
    return [f"{n}{i}" if lowered.count(n.lower()) > 1 else n for i, n in enumerate(names)]


def header_check(lines: DataFrame, expected: Sequence[str] = EXPORT_HEADER) -> DataFrame:
    """Per file_id: the cell count of its header line (0 without one) and whether it is as expected."""
    heads = (lines.where(F.col("line_no") == 0)
                  .groupBy("file_id")
                  .agg(F.max(F.struct(cell_count(F.col("line")).alias("n"),
                                      F.transform(split_cells(F.col("line")), normalize_name).alias("cells"))).alias("h")))
    files = lines.select("file_id").distinct()
    want = F.array(*[F.lit(c) for c in expected])
    return (files.join(heads, "file_id", "left")
                 .select("file_id",
                         F.coalesce(F.col("h.n"), F.lit(0)).cast("int").alias("header_cells"),
                         F.coalesce(F.col("h.cells") == want, F.lit(False)).alias("header_ok")))


class HeaderMismatch(ValueError):
    """Export files lack the expected header; ``file_ids`` has the first of them."""

    def __init__(self, file_ids: list[int]):
        self.file_ids = file_ids
        super().__init__(f"export files without the expected header: {file_ids}")


def require_headers(lines: DataFrame, expected: Sequence[str] = EXPORT_HEADER) -> None:
    """Raise :class:`HeaderMismatch` if a file's header is missing or not the expected one."""
    wrong = header_check(lines, expected).where(~F.col("header_ok")).orderBy("file_id").limit(20).collect()
    if wrong:
        raise HeaderMismatch([r.file_id for r in wrong])


def malformed_lines(lines: DataFrame, width: int = len(EXPORT_HEADER)) -> DataFrame:
    """Data lines that are not one complete CSV record of ``width`` cells, with the reason."""
    reason = (F.when(ends_in_open_quote(F.col("line")), F.lit("open_quote"))
               .when(cell_count(F.col("line")) != width, F.lit("cell_count")))
    return data_lines(lines).select("file_id", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def loadable_lines(lines: DataFrame, width: int = len(EXPORT_HEADER)) -> DataFrame:
    """Data lines that are complete CSV records of ``width`` cells."""
    ok = ~ends_in_open_quote(F.col("line")) & (cell_count(F.col("line")) == width)
    return data_lines(lines).where(ok)


def raw_header(lines: DataFrame, default: Sequence[str] = EXPORT_HEADER) -> list[str]:
    """Header cells of the file with the smallest id (one row read on the driver), else ``default``."""
    row = (lines.where(F.col("line_no") == 0).orderBy("file_id")
                .select(split_cells(F.col("line")).alias("cells")).first())
    return list(row["cells"]) if row is not None else list(default)


def csv_scan_lines(lines: DataFrame, header: Sequence[str], keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Data lines read as CSV records into text columns named by ``header`` (made unique).

    Surrounding quotes are removed and doubled quotes undone; an empty cell is NULL; missing
    trailing cells are NULL and surplus cells are dropped.

    The parsed record is the input of a one-row generator (``inline``): filters on the cells,
    including the not-NULL filters Spark infers for join keys, then stop above the parse
    instead of being pushed into the scan, where they would parse every line a second time.
    """
    names = safe_column_names(header)
    ddl = ", ".join("`" + n.replace("`", "``") + "` STRING" for n in names)
    rec = F.from_csv(F.col("line"), ddl, CSV_OPTIONS)
    return data_lines(lines).select(*keep, F.inline(F.array(rec)))


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns: integers with ``try_cast``, timestamps as UTC wall time; bad text gives NULL."""
    def typed(name: str, t: str) -> Column:
        c = F.col(name)
        if t == "timestamp":
            return parse_utc_timestamp(c)
        return c.try_cast(t)
    return df.withColumns({n: typed(n, t) for n, t in types.items() if n in df.columns})
