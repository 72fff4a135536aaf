"""Toxic documents by a weighted lexicon, learned from labelled ones.

Texts are folded first: look-alike letters of other scripts and digits written for letters become the
letters they stand for. The lexicon holds word stems that set toxic documents apart, with the log of
how much likelier they are there. An Aho-Corasick automaton finds the longest entries; exception
phrases have weight 0 and cover the stems inside them. The sum, relative to the text's length,
becomes a probability by logistic regression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.lexicon import Matcher, choose, fold, patterns
from flatbed.llm.storage import stored
from flatbed.sources.parquet import read_table

#: Harmless phrases that contain a word often used as an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clown show", "pond scum", "soap scum")
#: Labelled documents of each class that the lexicon is learned from, at most (about).
SAMPLE = 4_000


@dataclass(frozen=True)
class Toxicity:
    """A learned lexicon and the line that turns a text's density of entries into log odds."""

    lexicon: dict[str, float]
    intercept: float
    slope: float

    def score(self) -> Callable[[Column], Column]:
        """A column function: a text's probability of being toxic, from 0 to 1; null counts as empty."""
        densities = _densities(self.lexicon)
        return lambda text: 1 / (1 + F.exp(-(self.intercept + self.slope * densities(text))))


def density(matcher: Matcher, text: str | None) -> float:
    """Weight of the entries found, relative to the root of the length, on a log scale."""
    folded = fold(text or "")
    return float(np.log1p(matcher.total(folded) / np.sqrt(30 + len(folded) / 6)))


def _densities(lexicon: dict[str, float]) -> Callable[[Column], Column]:
    """:func:`density` as a column function."""
    @F.pandas_udf("double")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for batch in texts:
            yield pd.Series([density(matcher, text) for text in batch], dtype=float)
    return found


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found[toxic].update(patterns(fold(text or "")))
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([found[1][p] for p in names], pa.int64()),
                                          pa.array([found[0][p] for p in names], pa.int64())], ["pattern", "bad", "good"])


def _fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one variable, by Newton's method with a slight ridge."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2),
                               design.T @ (weight * (y - p)) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: Sequence[str] = EXCEPTIONS,
          common: float = 0.01) -> Toxicity:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    A hash of the ids picks about ``sample`` labelled documents of each class, or all if there are
    fewer. A pattern is learned from if it is in three texts and in a share of ``common`` of either class of the
    sample: rarer ones could hardly change a verdict, and this bounds what is collected. Without any toxic document nothing is ever found toxic.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample / max(sample, total.get(1, 0))).otherwise(sample / max(sample, total.get(0, 0)))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # At most about twice the sample size, so it may be sent to every task.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad:
        return Toxicity({}, -10.0, 0.0)
    counts = (texts.mapInArrow(_count_patterns, "pattern string, bad long, good long").groupBy("pattern")
                   .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                   .where((F.col("bad") >= max(3, common * bad)) | (F.col("good") >= max(3, common * good))))
    lexicon = choose(((r["pattern"], r["bad"], r["good"]) for r in counts.toLocalIterator()), bad, good, min_weight=2.0)
    lexicon |= {fold(phrase): 0.0 for phrase in exceptions}
    # Two numbers for each text of the sample; the texts stay in the tasks.
    x, y = np.array(texts.select(_densities(lexicon)("text"), F.col("toxic").cast("double")).collect(), float).T
    # Each class counts as often as it is in the labels, not in the sample.
    weight = np.where(y == 1, total[1] / bad, total.get(0, 0) / max(good, 1))
    return Toxicity(lexicon, *_fit_line(x, y, weight))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, by checksum, that is never learned from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = learn(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score()("text").alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def drop_toxic(docs: DataFrame, model: Toxicity, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    return docs.where(model.score()(F.col(text_column)) < threshold)
