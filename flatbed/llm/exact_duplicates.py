"""Exact duplicates: texts that are the same once white space is taken out.

A table is taken as successive deliveries. The texts of each delivery are grouped among
themselves by digest. What a delivery brings that was not seen before is stored as a snapshot, which never
changes, with a static binary-fuse filter (about 9 bits for each text). Later deliveries are screened with
these filters, and only texts that one of them reports are looked up in its snapshot. The bytes of the texts in
the buckets found there are compared as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm import fuse
from flatbed.llm.storage import mark, repeated, stored
from flatbed.operators.skew import skew_join
from flatbed.sources.parquet import read_table

#: Texts in one bucket of a snapshot's filter, on average.
BUCKET_SIZE = 50_000
#: Bits that tell which texts may have to be compared: 8 MB.
SLOTS = 1 << 26


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of each 256-bit digest."""
    data = b"".join(digests.to_pylist())
    return np.frombuffer(data, np.uint64)[::4] if data else np.empty(0, np.uint64)


def _bucket(n: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n)).alias("bucket")


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, filter)``: one binary-fuse filter for each bucket of a snapshot's digests."""
    def one(table: pa.Table) -> pa.Table:
        keys = np.unique(_keys(table.column("digest")))
        return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([fuse.build(keys)], pa.binary())})
    return groups.select(_bucket(buckets), "digest").groupBy("bucket").applyInArrow(one, "bucket long, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``incoming`` plus ``seen``: false for texts that are surely not in the snapshot."""
    keyed = incoming.select(_bucket(buckets), *incoming.columns)

    def one(table: pa.Table, own: pa.Table) -> pa.Table:
        seen = np.zeros(table.num_rows, bool)
        if own.num_rows:
            seen = fuse.contains(own.column("filter")[0].as_py(), _keys(table.column("digest")))
        return table.drop_columns("bucket").append_column("seen", pa.array(seen))
    schema = incoming.withColumn("seen", F.lit(True)).schema
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(one, schema)


@dataclass
class Snapshot:
    """Distinct texts that one delivery brought first, with their filter."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Store ``groups`` (digest, first, size) and build their filter, once and for all."""
    groups = stored(groups, "snapshot")
    buckets = max(1, -(-groups.count() // BUCKET_SIZE))
    return Snapshot(groups, stored(build_filters(groups, buckets), "filters"), buckets)


def _digest(text: Column) -> tuple[Column, Column]:
    """A text without white space, and its digest."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return bare, F.unhex(F.sha2(bare, 256))


class DigestClash(ArithmeticError):
    """Different texts with one digest."""


def _maybe_in(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` (digest and others) without most of those whose digest ``found`` lacks, and without moving any.

    The digests found mark a bitmap of ``SLOTS`` bits. It is broadcast, as it has the same size for any input.
    """
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS)) + 1
    marks = found.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(at, F.lit(8)))), F.lit(2)) == 1
    near = texts.withColumn("_part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "_part")
    return near.where(marked).select(*texts.columns)


def compare_bytes(texts: DataFrame, found: DataFrame) -> None:
    """Raise :class:`DigestClash` unless all texts in each of the exact buckets ``found`` (digest) have the same bytes.

    Only the least and the greatest text of a bucket are kept, already within each task.
    """
    bare, digest = _digest(F.col("text"))
    buckets = found.select("digest").distinct()
    own = skew_join(_maybe_in(texts.select(digest.alias("digest"), bare.alias("bare")), buckets), buckets, "digest", "left_semi")
    unequal = own.groupBy("digest").agg(F.min("bare").alias("least"), F.max("bare").alias("greatest")).where("least != greatest")
    if not unequal.isEmpty():
        raise DigestClash("different texts share a SHA-256 digest")


def _verdicts(rows: DataFrame, deliveries: int) -> DataFrame:
    """``rows`` (doc_id, text and others) without text, plus digest, and its group's first row and size."""
    bare, digest = _digest(F.col("text"))
    prints = stored(rows.select(*[c for c in rows.columns if c != "text"], F.monotonically_increasing_id().alias("row"),
                                F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), digest.alias("digest")), "digests")
    # The least of these is the row that stays: longest text, then smallest id (null last).
    rank = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    snapshots: list[Snapshot] = []
    known: list[DataFrame] = []
    for i in range(deliveries):
        fresh = stored(prints.where(F.pmod("row", F.lit(deliveries)) == i).groupBy("digest")
                             .agg(F.min(rank).alias("first"), F.count("*").alias("size")), "delivery")
        for snapshot in snapshots:
            screened = stored(screen(fresh, snapshot.filters, snapshot.buckets), "screened")
            reported = screened.where("seen").drop("seen")
            again = stored(skew_join(reported, snapshot.groups.select("digest"), "digest", "left_semi"), "known")
            known.append(again)
            fresh = screened.where(~F.col("seen")).drop("seen").unionByName(skew_join(reported, again.select("digest"), "digest", "left_anti"))
        snapshots.append(take_snapshot(fresh))
    if known:
        compare_bytes(rows.select("text"), reduce(DataFrame.unionByName, known))
    groups = reduce(DataFrame.unionByName, [s.groups for s in snapshots] + known).groupBy("digest").agg(
        F.min("first").alias("first"), F.sum("size").alias("size"))
    return skew_join(prints, groups, "digest")


def exact_duplicates(docs: DataFrame, deliveries: int = 2, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, stays, text_sha256)`` for every input row.

    Texts are equal when they agree without ASCII white space; a null text counts as empty. Of
    equal texts the row with the most code points stays, then the smallest id (null ids last),
    then the first of repeated rows. ``text_sha256`` is the digest of the text without white space,
    in hexadecimal. ``deliveries`` is the number of parts that the table is taken in. An empty
    table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return _verdicts(rows, deliveries).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("stays"), F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents, white space aside."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.withColumnRenamed("stays", "kept")


def drop_exact_duplicates(docs: DataFrame, deliveries: int = 2, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), mark(docs).alias("mark"))
    stays = (F.col("row") == F.col("first.row")).cast("long")
    return repeated(docs, _verdicts(rows, deliveries).select("mark", stays.alias("copies")))
