"""Token counts of greedy longest-match word pieces, in time linear in the text.

The vocabulary is a trie with failure links. When a word leaves the trie, the pieces that the greedy
split would have taken so far are already counted at the node, and its link leads to where the
rest of the word stands. No piece is ever built and no letter is read twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.sources.parquet import read_table

#: Marks the start of a word in the vocabulary's pieces.
START = "▁"


class PieceCounter:
    """Counts a word's greedy longest-match pieces; a letter that begins none counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for letter in piece:
                # Each letter has a node below the root, so that a link always leads somewhere.
                for at in (0, node):
                    if self.next[at].setdefault(letter, len(self.next)) == len(self.next):
                        self.next.append({})
                node = self.next[node][letter]
            whole.add(node)
        self.popped = [0] * len(self.next)
        self.link = [0] * len(self.next)
        for letter, node in self.next[0].items():
            self.popped[node] = 1 if node in whole else len(letter.encode())
        level = list(self.next[0].values())
        while level:
            below = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    below.append(node)
                    if node in whole:
                        self.popped[node] = 1
                        continue
                    count, at = self.popped[parent], self.link[parent]
                    while letter not in self.next[at]:
                        count, at = count + self.popped[at], self.link[at]
                    self.popped[node], self.link[node] = count, self.next[at][letter]
            level = below

    def __call__(self, word: str) -> int:
        count, node = 0, 0
        for letter in START + word:
            while node and letter not in self.next[node]:
                count, node = count + self.popped[node], self.link[node]
            if letter in self.next[node]:
                node = self.next[node][letter]
            else:
                count += len(letter.encode())
        while node:
            count, node = count + self.popped[node], self.link[node]
        return count


@cache
def _counter(folder: str):
    """A process's counter for the vocabulary ``piece_bpe_32k`` of ``folder``; frequent words are remembered."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    own = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return lru_cache(300_000)(PieceCounter(model.id_to_piece(i) for i in own))


def token_counts(docs: DataFrame, tokenizers: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every input row.

    Words stand between white space. Letters outside the vocabulary count as its single-byte pieces. Null, empty and blank texts have none. Null or repeated ids
    are rows like others. An empty table gives an empty result. ``tokenizers`` is the vocabulary's folder,
    by default that in the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _counter(folder)
        for batch in texts:
            words = [(text or "").split() for text in batch]
            yield pd.DataFrame({"n_words": [len(w) for w in words], "n_tokens": [sum(map(pieces, w)) for w in words]}, dtype="int64")
    return docs.select(F.col(id_column).alias("doc_id"), count(text_column).alias("counts")).select("doc_id", "counts.*")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of all documents."""
    return token_counts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
