"""Shards of nearly equal bytes by Karmarkar-Karp differencing; equal texts stay together.

Every group of equal texts starts as a partial partition that has its bytes in one shard. The
two partial partitions with the largest spread are combined, the fullest shard of one with the
emptiest of the other, until one is left. Tasks do so for blocks of groups; the blocks' partial
partitions (one number per shard) are then combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.storage import dense_numbers, stored
from flatbed.operators.skew import skew_join
from flatbed.sources.parquet import read_table

#: Groups that one task combines at a time. The driver later gets one row for each such block.
BLOCK = 100_000


def difference(sums: np.ndarray) -> np.ndarray:
    """The shard that each shard of each partial partition ends up in.

    ``sums`` has a row for every partial partition and a column for every shard.
    """
    n, k = sums.shape
    if n == 0:
        return np.empty((0, k), np.int64)
    state: list[np.ndarray | None] = list(sums)
    heap = [(int(low - high), i) for i, (low, high) in enumerate(zip(sums.min(1), sums.max(1)))]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down, up = np.argsort(-state[a], kind="stable"), np.argsort(state[b], kind="stable")
        total = state[a][down] + state[b][up]
        merges.append((a, b, down.astype(np.int16), up.astype(np.int16)))
        state[a] = state[b] = None
        state.append(total)
        heapq.heappush(heap, (int(total.min() - total.max()), len(state) - 1))
    final: dict[int, np.ndarray] = {heap[0][1]: np.arange(k)}
    for own in range(len(state) - 1, n - 1, -1):
        a, b, down, up = merges[own - n]
        place = final.pop(own)
        for child, order in ((a, down), (b, up)):
            final[child] = np.empty(k, np.int64)
            final[child][order] = place
    return np.stack([final[i] for i in range(n)])


def _assign(shards: int):
    """For ``mapInArrow``: each group's shard within the partial partition of its block."""
    def block(parts: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        sizes = table.column("bytes").to_numpy()
        sums = np.zeros((len(sizes), shards), np.int64)
        sums[:, 0] = sizes
        bins = difference(sums)[:, 0]
        first = table.column("digest")[0].as_py().hex()
        return pa.RecordBatch.from_arrays([table.column("digest").combine_chunks(), table.column("bytes").combine_chunks(),
                                           pa.array([f"{first}-{number}"] * len(sizes)), pa.array(bins)],
                                          ["digest", "bytes", "block", "bin"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, number = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                held += batch.num_rows
            if held >= BLOCK:
                yield block(parts, number)
                parts, held, number = [], 0, number + 1
        if parts:
            yield block(parts, number)
    return run


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every input row.

    ``size`` is the UTF-8 bytes of the text plus 8 for the record's frame. Shards 0 to ``shards`` - 1
    hold nearly equal bytes, as far as the largest group of equal texts allows; ``slot`` numbers a
    shard's rows from 0. A null text counts as empty and shares its group. Null or repeated
    ids are rows like others. An empty table gives an empty result.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                              (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.unhex(F.sha2(text, 256)).alias("digest")), "sizes")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    binned = stored(groups.mapInArrow(_assign(shards), "digest binary, bytes long, block string, bin long"), "bins")
    sums = binned.groupBy("block").pivot("bin", list(range(shards))).agg(F.sum("bytes")).fillna(0).orderBy("block").collect()
    table = np.array([list(r)[1:] for r in sums], np.int64).reshape(len(sums), shards)
    places = [(r["block"], row.tolist()) for r, row in zip(sums, difference(table))]
    blocks = docs.sparkSession.createDataFrame(places, "block string, places array<long>")
    placed = stored(binned.join(blocks, "block").select("digest", F.get("places", F.col("bin")).cast("int").alias("shard")), "shards")
    final = stored(skew_join(rows, placed, "digest").drop("digest"), "placed")
    return dense_numbers(final, "shard", "row", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def run_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    found = balanced_shards(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
