"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatbed.llm.exact_duplicates import drop_exact_duplicates
from flatbed.llm.mixing import mix_sources
from flatbed.llm.near_duplicates import drop_near_duplicates
from flatbed.llm.packing import pack
from flatbed.llm.storage import stored
from flatbed.llm.toxicity import drop_toxic, learn
from flatbed.sources.parquet import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not find toxic."""
    return drop_toxic(docs, learn(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more on five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their shares of the words."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 tokens, each from one document."""
    return pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("source mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
