"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the longest
length as fit, then one for each binary digit of the rest. A piece is a sequence of its own, so no
sequence crosses documents and none is padded; sequences of equal length have consecutive
numbers, ready to be batched together.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatbed.llm.storage import stored
from flatbed.llm.tokens import byte_bpe
from flatbed.sources.parquet import read_table

#: Id that ends every document.
END = 1


def lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, none above ``longest`` (itself one), largest first."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def _cut(folder: str, longest: int, with_ids: bool):
    """For ``mapInArrow``: the pieces of every text, those of equal length numbered within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, numbers = byte_bpe(folder), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield piece_batch(encode, numbers, batch.slice(at, 500))

    def piece_batch(encode, numbers: Counter, batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, start, length, check, total, number, ids = [], [], [], [], [], [], []
        for i, text in enumerate(batch.column("text")):
            own = np.array([*encode(text.as_py() or ""), END], "<i4")
            data, at, n = memoryview(own.tobytes()), 0, len(own)
            for size in lengths(n, longest):
                owner.append(i)
                start.append(at)
                length.append(size)
                check.append(zlib.crc32(data[4 * at:4 * (at + size)]))
                total.append(n)
                number.append(numbers[size])
                numbers[size] += 1
                at += size
            if with_ids:
                ids.append(own)
        out = [batch.column("doc_id").take(pa.array(owner, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, check, total, number))]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "number"]
        if with_ids:
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))))
            names.append("ids")
        return pa.RecordBatch.from_arrays(out, names)
    return run


def pack(docs: DataFrame, longest: int = 2048, with_ids: bool = True, tokenizers: str | None = None,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens[, ids], sequence_id, offset)`` for every piece.

    A document is its text's token ids and the end id 1. ``start`` counts the document's tokens before the
    piece, ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers; ``offset``, the
    place in the sequence, is always 0. ``longest`` is a power of two. ``tokenizers`` is the folder of the
    vocabulary, by default that in the environment variable TOKENIZER_DIR.

    A null or empty text is its end id alone. Null or repeated ids are rows like others. An empty
    table gives an empty result; other columns are not read.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, number long" + ", ids array<int>" * with_ids
    pieces = rows.mapInArrow(_cut(folder, longest, with_ids), schema)
    pieces = stored(pieces.withColumn("task", F.spark_partition_id()), "pieces")
    # Sequences are numbered by length, then task: each task's numbers move on by those before it.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    sizes = sorted((r["length"], r["n"]) for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect())
    shorter = {length: sum(n for other, n in sizes if other < length) for length, _ in sizes}
    first = F.coalesce(*[F.when(F.col("length") == k, F.lit(v)) for k, v in shorter.items()], F.lit(0)).cast("long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", (first + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("first"))
    # One row for each task and length, a dozen a task, whatever the size of the texts.
    return (pieces.join(F.broadcast(starts), ["length", "task"]).withColumn("sequence_id", F.col("first") + F.col("number"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids, "sequence_id", F.lit(0).cast("long").alias("offset")))


def run_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of all documents packed into sequences of at most 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), with_ids=False)
