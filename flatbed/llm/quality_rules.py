"""Quality rules: counts of a text's words, symbols and repeats, and its tokeniser fertility.

A public vocabulary fits ordinary prose: it takes few tokens for its characters, seldom falls back to
single bytes, and uses many different tokens. Text that is garbled, encoded, or the same few words
over and over stands out in one of these measures. What is ordinary depends on the language, so
the bands come from each language's own documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.storage import stored
from flatbed.llm.textblocks import LINE_END, WHITE, Block, blocks, windows
from flatbed.operators.skew import skew_join
from flatbed.sources.parquet import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CONTINUED = (np.arange(256) & 0xC0) == 0x80
WINDOW = 5

#: How far below or above the middle half of its language a measure may lie, in widths of that half.
REACH = 2.0
#: Least half-widths of a band, so that a language of uniform texts does not reject its own.
LEAST = {"chars_per_token": 0.05, "byte_share": 0.05, "token_entropy": 1.0}


@cache
def _pieces(folder: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The vocabulary ``piece_bpe_32k`` of ``folder`` and which of its ids are single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which of the values occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def base_counts(block: Block) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated 5-word windows."""
    words = block.runs()
    lines = block.runs(LINE_END)
    with_word = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    hashes, first, bounds = windows(words, WINDOW, short=False)
    n_lines, n_repeats = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
    for i in range(len(block)):
        own = lines.hash[lines.first[i]:lines.first[i + 1]][with_word[lines.first[i]:lines.first[i + 1]]]
        n_lines[i] = len(own) - len(np.unique(own)) if len(own) > 1 else 0
        a, b = int(bounds[i]), int(bounds[i + 1])
        if b - a > 1:
            ordered = np.sort(hashes[a:b])
            if (ordered[1:] == ordered[:-1]).any():
                start = first[a:b][_repeated(hashes[a:b])] - words.first[i]
                edges = np.zeros(words.first[i + 1] - words.first[i] + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + WINDOW, -1)
                n_repeats[i] = np.count_nonzero(np.cumsum(edges))
    return {"n_words": np.diff(words.first), "word_chars": np.diff(block.bounds) - block.count(WHITE | CONTINUED),
            "n_symbols": block.count(SYMBOLS), "n_dup_lines": n_lines, "n_repeat_words": n_repeats}


def fertility(text: str, folder: str) -> tuple[float, float, float] | None:
    """Characters per token, share of byte tokens and token entropy in bits; None without tokens."""
    model, is_byte = _pieces(folder)
    ids = np.array(model.encode(text, num_threads=1), np.int64)
    if not len(ids):
        return None
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return len(text) / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def _measure(folder: str):
    """For ``mapInArrow``: all counts and measures of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                part = batch.slice(block.at, len(block))
                counts = base_counts(block)
                fit = [fertility(t.as_py() or "", folder) for t in part.column("text")]
                measures = [pa.array([f and f[j] for f in fit], pa.float64()) for j in range(3)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), *map(pa.array, counts.values()), *measures],
                                                 ["doc_id", "lang", *counts, *LEAST])
    return run


def _within(name: str, n_words: Column) -> Column:
    """Whether a measure lies within the band of its language; short texts get a wider one."""
    low, high = F.col(f"{name}_band")[0], F.col(f"{name}_band")[1]
    reach = F.greatest((high - low) * REACH, F.lit(LEAST[name])) * (1 + 60 / n_words)
    value = F.col(name)
    if name == "token_entropy":  # n different words have log2(n) bits, so a very short text can't reach the band
        most = F.log2(n_words)
        return value >= F.when(most < low - reach, most * 0.5).otherwise(low - reach)
    return (value <= high + reach) if name == "byte_share" else value.between(low - reach, high + reach)


def quality(docs: DataFrame, tokenizers: str | None = None, id_column: str = "doc_id", text_column: str = "text",
            lang_column: str = "lang") -> DataFrame:
    """Counts, measures, ``base_failed`` and ``kept`` for every input row.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in 5-word windows that occur twice
    or more. ``kept`` is false for these and for texts outside a band of their language. A null
    language is one of its own. Null, empty and blank texts count 0 of everything and fail. Null or
    repeated ids are rows like others. An empty table gives an empty result. ``tokenizers`` is the
    vocabulary's folder, by default that in the environment variable TOKENIZER_DIR.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    kind = {c: rows.schema[c].dataType.simpleString() for c in ("doc_id", "lang")}
    schema = (f"doc_id {kind['doc_id']}, lang {kind['lang']}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, chars_per_token double, byte_share double, token_entropy double")
    measured = stored(rows.mapInArrow(_measure(tokenizers or os.environ["TOKENIZER_DIR"]), schema), "measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    bands = measured.where(~failed).groupBy(F.struct("lang").alias("key")).agg(
        *[F.percentile_approx(m, [0.25, 0.75], 10_000).alias(f"{m}_band") for m in LEAST])
    judged = skew_join(measured.withColumn("key", F.struct("lang")), bands, "key", "left")
    fits = [_within(m, F.greatest("n_words", F.lit(1))) for m in LEAST]
    return judged.withColumn("kept", ~failed & F.coalesce(fits[0] & fits[1] & fits[2], F.lit(False))).drop(
        "key", "lang", *[f"{m}_band" for m in LEAST])


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality(read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]))
