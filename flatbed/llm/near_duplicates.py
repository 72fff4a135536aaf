"""Near-duplicate documents: circulant MinHash candidates, confirmed by exact Jaccard similarity.

1. Every text becomes its set of word shingles. Equal sets are one class from here on, however
   many copies there are.
2. A class's signature comes from two permutations only: the first scrambles the shingle hashes,
   the second is applied again and again, circularly shifted by one more place for every
   coordinate (C-MinHash). ``BANDS`` groups of ``ROWS`` coordinates are the buckets of the class.
3. In each bucket the class that shares most buckets with others is compared with the rest on the
   full shingle sets, and connected components join what is linked.
4. Only where a bucket still holds several components are the classes outside its main component
   compared with the others there, in blocks that look up all their shingles at once. So classes
   of one component are never compared again, no pairs are listed, and no link between components
   is missed within a bucket.

Two classes with a similarity of 0.85 share no bucket with a probability below 1 in 100,000
(0.8: 1 in 2,500).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.storage import numbered, stored
from flatbed.llm.textblocks import U64, Sets, blocks, mix, shingle_sets
from flatbed.operators.graph import connected_components
from flatbed.operators.skew import skew_join
from flatbed.sources.parquet import read_table

ROWS, BANDS = 5, 20
#: Classes of either side in one comparison of step 4, on average.
BLOCK = 1000
U32 = np.uint32


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 32-bit numbers, in place."""
    x ^= x >> U32(16)
    x *= U32(0x85EBCA6B)
    x ^= x >> U32(13)
    x *= U32(0xC2B2AE35)
    x ^= x >> U32(16)
    return x


def signatures(sets: Sets, coordinates: int = ROWS * BANDS) -> np.ndarray:
    """Circulant MinHash signatures of the non-empty sets, one row per coordinate."""
    start = sets.bounds[:-1][sets.sizes() > 0]
    out = np.empty((coordinates, len(start)), U32)
    if len(start):
        scrambled = (mix(sets.values) >> U64(32)).astype(U32)
        for k in range(coordinates):
            out[k] = np.minimum.reduceat(_permute(scrambled + U32(k)), start)
    return out


def buckets(signature: np.ndarray) -> np.ndarray:
    """Each set's bucket keys (one column per band) from its signature."""
    keys = np.empty((signature.shape[1], BANDS), U64)
    for band in range(BANDS):
        key = np.full(signature.shape[1], band, U64)
        for row in signature[band * ROWS:(band + 1) * ROWS]:
            key = mix(key * U64(0x9E3779B97F4A7C15) + row)
        keys[:, band] = key
    return keys


def _sketch(width: int):
    """For ``mapInArrow``: set size, 128-bit set digest and bucket keys of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for block in blocks(batch.column("text")):
                sets = shingle_sets(block, width)
                sizes = sets.sizes()
                full = sizes > 0
                start = sets.bounds[:-1][full]
                digest = np.zeros((2, len(block)), U64)
                keys = buckets(signatures(sets))
                if len(start):
                    for half, salt in enumerate((0xA24BAED4963EE407, 0x9FB21C651E98DF25)):
                        digest[half, full] = np.add.reduceat(mix(sets.values ^ U64(salt)), start)
                yield pa.RecordBatch.from_arrays([
                    rows.slice(block.at, len(block)), pa.array(sizes),
                    pa.array(digest[0].view(np.int64), mask=~full), pa.array(digest[1].view(np.int64), mask=~full),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)),
                                             pa.array(keys.ravel().view(np.int64))),
                ], ["row", "n_shingles", "set1", "set2", "buckets"])
    return run


def _confirm(width: int, percent: int):
    """For ``mapInArrow``: the pairs whose full shingle sets overlap by ``percent`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            right = _each_set(batch.column("text_b"), width)
            for i, (x, y) in enumerate(zip(_each_set(batch.column("text_a"), width), right)):
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[i] = 100 * common >= percent * (len(both) - common)
            keep = pa.array(linked)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])
    return run


def _each_set(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        sets = shingle_sets(block, width)
        for a, b in zip(sets.bounds[:-1].tolist(), sets.bounds[1:].tolist()):
            yield sets.values[a:b]


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) that the full shingle sets confirm."""
    with_a = skew_join(pairs, texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = skew_join(with_a, texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.mapInArrow(_confirm(width, percent), "a long, b long")


def _may_link(n: str, m: str, percent: int):
    """Sets of too different sizes can't overlap enough."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _bridges(width: int, percent: int):
    """For ``applyInArrow``: the linked components among a block of strays and a block of others.

    Each other set is looked up in the strays' sorted shingles, so that all strays are compared at once.
    """
    def run(group: pa.Table) -> pa.Table:
        stray = group.column("stray").to_numpy()
        component = group.column("component").to_numpy()
        sets = list(_each_set(group.column("text"), width))
        strays = np.flatnonzero(stray)
        sizes = np.array([len(sets[i]) for i in strays], np.int64)
        values = np.concatenate([sets[i] for i in strays]) if len(strays) else np.empty(0, U64)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(strays)), sizes)[order]
        found = set()
        for i in np.flatnonzero(~stray):
            low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(strays))
            linked = strays[100 * common >= percent * (sizes + len(sets[i]) - common)]
            found.update((int(component[j]), int(component[i])) for j in linked if component[j] != component[i])
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _across(mixed: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between components, of ``(main, id, component)``: classes that met in buckets with one main component.

    Classes outside the main component are compared with all others of their ``main``, block by block.
    """
    here = stored(mixed.distinct().withColumn("stray", F.col("component") != F.col("main")), "mixed")
    split = here.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"),
                                     F.ceil(F.count_if("stray") / BLOCK).alias("stray_blocks"))
    sized = skew_join(here, split, "main")
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    strays = sized.where("stray").select("main", "id", "component", "stray", own("stray_blocks").alias("i"), upto("blocks").alias("j"))
    others = sized.select("main", "id", "component", F.lit(False).alias("stray"), upto("stray_blocks").alias("i"), own("blocks").alias("j"))
    texts = rows.select(F.col("row").alias("id"), "text")
    return (skew_join(strays.unionByName(others), texts, "id").groupBy("main", "i", "j")
            .applyInArrow(_bridges(width, percent), "a long, b long").distinct())


def _components(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``(row, doc_id, text)``: set size and the row that stands for its component."""
    sketches = stored(rows.select("row", "text").mapInArrow(
        _sketch(width), "row long, n_shingles long, set1 long, set2 long, buckets array<long>"), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("set1", "set2")
                     .agg(F.min("row").alias("id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")),
                     "classes")
    members = classes.select("id", "n", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    crowded = stored(skew_join(members, sizes, "bucket"), "buckets")
    # The class that shares its buckets with the most others is the likeliest to be linked to them.
    central = crowded.groupBy("id").agg(F.sum("size").alias("shared"))
    pivots = (skew_join(crowded.drop("size"), central, "id").groupBy("bucket")
              .agg(F.max(F.struct("shared", (-F.col("id")).alias("first"), "n")).alias("pivot"))
              .select("bucket", (-F.col("pivot.first")).alias("pivot"), F.col("pivot.n").alias("m")))
    first = (skew_join(crowded, stored(pivots, "pivots"), "bucket")
             .where((F.col("id") != F.col("pivot")) & _may_link("n", "m", percent))
             .select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
    links = stored(_linked(first, rows, width, percent), "links")
    near = stored(connected_components(links, "a", "b"), "components")

    labelled = stored(skew_join(crowded, near.withColumnRenamed("node", "id"), "id", "left")
                      .select("bucket", "id", F.coalesce("component", "id").alias("component")), "labelled")
    main = (labelled.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
                    .agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("components"))
                    .where("components > 1").select("bucket", F.col("main.component").alias("main")))
    mixed = skew_join(labelled, main, "bucket").select("main", "id", "component")
    merged = connected_components(stored(_across(mixed, rows, width, percent), "bridges"), "a", "b")
    final = (skew_join(near.withColumnRenamed("component", "old"),
                    merged.select(F.col("node").alias("old"), F.col("component").alias("new")), "old", "left")
             .select("node", F.coalesce("new", "old").alias("component"))
             .unionByName(merged.select("node", "component")).groupBy("node").agg(F.min("component").alias("component")))
    by_set = skew_join(classes.select("set1", "set2", "id"), final.withColumnRenamed("node", "id"), "id", "left")
    by_set = by_set.select(F.struct("set1", "set2").alias("set"), F.coalesce("component", "id").alias("component"))
    return skew_join(sketches.select("row", "n_shingles", F.struct("set1", "set2").alias("set")), by_set, "set", "left").select(
        "row", "n_shingles", F.coalesce("component", "row").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Near-duplicate groups: ``(doc, n_shingles, component_id, stays)`` for every input row.

    ``doc`` is the input row as a struct. Rows are linked when the sets of their ``width``-word
    shingles (A-Z as a-z, words split at ASCII white space) have 100 * intersection >=
    ``percent`` * union. ``component_id`` is the smallest id that links lead to, ``stays`` is true
    for one row of each group: that with the smallest id, the first of them if it is repeated.

    A text of fewer words is one shingle. A null, empty or blank text has none and is a group of
    its own. Null ids come last and count only in groups without any other. An empty table
    gives an empty result.
    """
    table = numbered(docs, "documents")
    rows = table.select("row", F.col("doc")[id_column].alias("doc_id"), F.col("doc")[text_column].alias("text"))
    groups = stored(skew_join(_components(rows, width, percent), rows.select("row", "doc_id"), "row"), "groups")
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    verdict = skew_join(groups, first, "component").select(
        "row", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("stays"))
    return skew_join(table, verdict, "row").select("doc", "n_shingles", "component_id", "stays")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles, similarity 0.85 or more."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), width=3, percent=85)
    return found.select("doc.doc_id", "n_shingles", "component_id", F.col("doc.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of every near-duplicate group."""
    return near_duplicates(docs, **options).where("stays").select("doc.*")
