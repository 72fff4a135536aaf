"""Mixing sources to target weights by systematic sampling.

A source's documents are put in order of size, each with the copies it should give on average.
These add up along the order, and a document is emitted once for each boundary that its step
crosses. There is one boundary in every whole number, all set by one random offset of the source. So
every document gets its expected copies rounded down or up, and documents of any size are taken in
proportion.

Two things keep the words near their target. In every other whole number the boundary is mirrored: where
one takes a document larger than its neighbours, the next takes a smaller one. And documents above
the source's average size go first: the others' expected copies make up for what those took too much or too little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatbed.llm.storage import dense_numbers, mark, repeated, stored
from flatbed.sources.parquet import read_table
from flatbed.operators.skew import skew_join

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sizes`` (source, source_size) plus ``target``: the words each source should give.

    Sources in code point order, null last, take the weights in turn and share the whole corpus
    by them. No target exceeds ``most`` times its source; what is cut goes to the others by
    weight, until none is above. Expects one row per source, so its windows are small.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int") + 1)
    capped = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # In order of cap / weight the capped sources come first. With those before a source capped, the
    # rest is shared at this rate; the final rate is the highest of these.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(1))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (capped.withColumn("rate", left / open_weight)
                  .withColumn("target", F.least("cap", F.col("weight") * F.max("rate").over(everything)))
                  .select("source", "source_size", "target"))


def boundaries_before(place: Column, offset: Column) -> Column:
    """How many boundaries lie before ``place``: one in every whole number, at ``offset`` or, in odd ones, its mirror image."""
    whole = F.floor(place)
    here = F.when(whole % 2 == 0, offset).otherwise(1 - offset)
    return whole + F.when(place - whole > here, 1).otherwise(0)


def _copies(rows: DataFrame, weights: Sequence[float], most: float, seed: int) -> DataFrame:
    """``rows`` (doc_id, text, source and others) without text, plus size, source_size, target and copies."""
    measured = stored(rows.withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")).drop("text"), "sizes")
    totals = stored(measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("average")), "totals")
    targets = source_targets(totals.drop("average"), weights, most).select(F.struct("source").alias("key"), "target")
    targets = stored(skew_join(totals.withColumn("key", F.struct("source")).drop("source"), targets, "key"), "targets")
    sized = skew_join(measured.withColumn("key", F.struct("source")), targets, "key").withColumn("large", F.col("size") > F.col("average"))
    # Ties go by a hash of the id, so that reruns agree whatever the partitions.
    ordered = sized.orderBy("source", "large", "size", F.xxhash64("doc_id"), "doc_id").select(
        F.struct("key", "large").alias("part"), "*", F.monotonically_increasing_id().alias("place"))
    ranked = stored(dense_numbers(stored(ordered, "ordered"), "part", "place", "rank"), "ranked")

    offset = F.pmod(F.xxhash64(F.lit(seed), "key.source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = lambda step: boundaries_before((F.col("rank") + 1) * step, offset) - boundaries_before(F.col("rank") * step, offset)
    even = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    taken = ranked.where("large").groupBy("key").agg(F.sum(F.col("size") * copies(even)).alias("taken"), F.sum("size").alias("large_size"))
    left = (F.col("target") - F.coalesce("taken", F.lit(0))) / (F.col("source_size") - F.coalesce("large_size", F.lit(0)))
    rest = F.when(F.col("source_size") > F.coalesce("large_size", F.lit(0)), F.greatest(F.lit(0.0), F.least(left, F.lit(float(most))))).otherwise(even)
    return skew_join(ranked, taken, "key", "left").withColumn("copies", copies(F.when(F.col("large"), even).otherwise(rest)))


def mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 0,
            id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for every input row.

    ``size`` counts the text's words (0 for a null, empty or blank text). A source's ``target`` is its
    share of all words by ``weights``, at most ``most`` times its own words; ``copies`` times ``size``
    sums to nearly that. A null source is a source of its own, a source without words keeps each
    row once. Null or repeated ids are rows like others. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(source_column).alias("source"))
    return _copies(rows, weights, most, seed).select("doc_id", "size", "source_size", "target", "copies")


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    found = mixture(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with every row repeated, or left out, as the mixture asks."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(source_column).alias("source"), mark(docs).alias("mark"))
    return repeated(docs, _copies(rows, weights, most, seed).select("mark", "copies"))
