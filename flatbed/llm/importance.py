"""Importance resampling: the documents that look most like a target set.

Two generative models of hashed words and word pairs, one of the target texts and one of all texts,
give each document a log ratio: how much likelier it is as a target text. Adding Gumbel noise and
taking the highest sums draws documents without replacement, in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.storage import dense_numbers, stored
from flatbed.llm.textblocks import U64, Block, blocks, windows
from flatbed.sources.parquet import read_table

BUCKETS = 1 << 16
#: N-grams that a document's ratio is scaled to, so that long texts are not chosen or dropped by length.
DRAWN = 100
#: Target documents, on average, that the target model is learnt from. Their ids are few enough to broadcast,
#: so that no text is shuffled to be marked.
TARGETS = 20_000


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the index of the text it is from."""
    words = block.runs(fold_case=True)
    found = [(words.hash, words.first)]
    pairs, _, bounds = windows(words, 2, short=False)
    found.append((pairs, bounds))
    owner = np.concatenate([np.repeat(np.arange(len(block)), np.diff(b)) for _, b in found])
    return (np.concatenate([h for h, _ in found]) % U64(BUCKETS)).astype(np.int64), owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: a task's n-gram counts by bucket, of all and of the target texts."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            buckets, owner = features(block)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[target[block.at:block.at + len(block)][owner]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per bucket: log of its share in the target texts over its share in all, of ``(text, target)``."""
    found = docs.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    counts = np.ones((2, BUCKETS))
    for r in found.toLocalIterator():
        counts[:, r["bucket"]] += r["raw"], r["target"]
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 0, id_column: str = "doc_id",
             text_column: str = "text", targets: int = TARGETS) -> DataFrame:
    """``(doc_id, log_ratio, draw, kept)`` for every input row; ``kept`` for that ``share`` of the rows.

    ``target_ids`` has the ids of the target documents in its one column. If they are more than
    ``targets``, the target model is learnt from about that many, chosen by a hash of the id; the
    model of all texts always counts every row. ``log_ratio`` is scaled to
    texts of 100 n-grams and is null for texts without words, which are never kept while others
    are left. The noise comes from ``seed`` and the id, so reruns agree; rows with the same
    draw go by id. Null ids are rows like others. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ids = target_ids.toDF("doc_id").where("doc_id is not null")
    part = min(1.0, targets / max(1, ids.count()))
    ids = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(part * (1 << 40))).distinct().withColumn("target", F.lit(True))
    ratios = log_ratios(rows.join(F.broadcast(ids), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target")))

    @F.pandas_udf("double")
    def log_ratio(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), np.nan)
        for block in blocks(pa.array(texts, pa.string())):
            buckets, owner = features(block)
            n = np.bincount(owner, minlength=len(block))
            total = np.bincount(owner, ratios[buckets], len(block))
            out[block.at:block.at + len(block)] = np.where(n, DRAWN * total / np.maximum(n, 1), np.nan)
        return pd.Series(out)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = stored(rows.select("doc_id", F.nanvl(log_ratio("text"), F.lit(None)).alias("log_ratio"))
                        .withColumn("draw", F.col("log_ratio") - F.log(-F.log(uniform))), "draws")
    ordered = stored(scored.orderBy(F.col("draw").desc_nulls_last(), "doc_id").select(
        "*", F.lit(0).alias("all"), F.monotonically_increasing_id().alias("place")), "ordered")
    chosen = F.col("rank") < int(share * scored.count())
    return dense_numbers(ordered, "all", "place", "rank").select("doc_id", "log_ratio", "draw", chosen.alias("kept"))


def run_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 85% of all documents drawn as most like those labelled as good."""
    good = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where("quality = 1").select("doc_id")
    return resample(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), good, share=0.85)
