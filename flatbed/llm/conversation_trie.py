"""A prefix trie of conversations, built as a burst trie.

Conversations that begin with the same turns share the nodes of those turns, so a model's cache
can keep each shared beginning once. Equal conversations are folded into one first. All of them
start in one container under the root. A container that is too large bursts: its head becomes a
node, and what it holds moves to one container for each next turn. Containers that are small enough
are dealt to shards by their head; there each is sorted and swept once into all its nodes. Burst heads then
add up what their containers report, deepest first.

Turns are known by two 64-bit hashes of role and text, and stay rows of their own throughout: no
conversation is ever held whole, except inside a small container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.storage import stored
from flatbed.operators.running import with_running
from flatbed.operators.skew import skew_join

WORD = r"[^\x20\x09-\x0D]+"
#: Turns that a container may hold before it bursts.
CONTAINER = 2_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends long, head struct<a:long,b:long>")


def _turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, turn, words, words_so_far)``: each turn with its place from 1, as a pair of hashes and a word count."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = stored(turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit(1), role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.lit(1).cast("long").alias("one"), F.monotonically_increasing_id().alias("row")), "turns")
    placed = with_running(hashed, "conv_id", ["at", "a", "b", "row"], sums={"depth": "one", "words_so_far": "words"})
    return stored(placed.select("conv_id", "depth", F.struct("a", "b").alias("turn"), "words", "words_so_far"), "placed")


def _fold(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Distinct conversations ``(owner, n, turns, words)``, and every ``conv_id`` with its owner, the least of the equal ones."""
    # Exclusive-or of hashes that hold the place: equal for equal conversations, and built up in parts.
    mark = lambda salt: F.bit_xor(F.xxhash64("depth", "turn", F.lit(salt)))
    whole = turns.groupBy("conv_id").agg(mark(1).alias("a"), mark(2).alias("b"), F.count("*").alias("turns"), F.sum("words").alias("words"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        zero = F.lit(0).cast("long")
        whole = whole.unionByName(ids.join(whole, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in ("a", "b", "turns", "words")]))
    whole = stored(whole.select("conv_id", F.struct("a", "b", "turns", "words").alias("key")), "whole")
    owners = stored(whole.groupBy("key").agg(F.min("conv_id").alias("owner"), F.count("*").alias("n")), "owners")
    return owners.select("owner", "n", "key.turns", "key.words"), skew_join(whole, owners, "key").select("conv_id", "owner")


def _burst(owners: DataFrame, turns: DataFrame, container: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Containers that need no further burst, and the heads that burst, each as one table for every depth."""
    zero = F.lit(0).cast("long")
    held = owners.select("*", F.struct(zero.alias("a"), zero.alias("b")).alias("head"), F.lit(None).cast("struct<a:long,b:long>").alias("up"),
                         zero.alias("last"))
    settled, heads, level = [], [], 0
    while True:
        held = stored(held, "held")
        sizes = held.groupBy("head").agg(F.count("*").alias("owners"), F.sum(F.col("turns") - level).alias("load"))
        sized = stored(skew_join(held, sizes, "head").withColumn("level", F.lit(level).cast("long")), "containers")
        large = (F.col("load") > container) & ((F.col("owners") > 1) | F.lit(level == 0))
        settled.append(sized.where(~large))
        burst = sized.where(large).drop("owners", "load")
        if burst.isEmpty():
            return settled, heads
        heads.append(stored(burst.groupBy("head").agg(
            F.min("owner").alias("conv_id"), F.sum("n").alias("n_convs"), F.first("up").alias("up"), F.first("last").alias("last"),
            F.max(F.when(F.col("turns") == level, F.col("owner"))).alias("ends")), "heads"))
        level += 1
        following = turns.where(F.col("depth") == level).select(F.col("conv_id").alias("owner"), "turn", F.col("words").alias("next"))
        held = burst.join(following, "owner").select(
            "owner", "n", "turns", "words", F.struct(F.xxhash64("head.a", "turn").alias("a"), F.xxhash64("turn", "head.b").alias("b")).alias("head"),
            F.col("head").alias("up"), F.col("next").alias("last"))


def _chains(containers: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes of containers with a single conversation: one for each turn from the head on."""
    own = turns.select(F.col("conv_id").alias("owner"), "depth", F.col("words").alias("own"), "words_so_far")
    last = F.col("depth") == F.col("turns")
    return skew_join(own, containers, "owner").where("depth >= level").select(
        F.col("owner").alias("conv_id"), "depth", F.when(F.col("depth") > F.col("level"), F.col("owner")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n") - 1) * (F.col("words") - F.col("words_so_far") + F.col("own"))).alias("saved_tokens"),
        F.when(last, F.col("owner")).alias("ends"), F.when(F.col("depth") == F.col("level"), F.col("head")).alias("head"))


def _sweeps(containers: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes of containers with several conversations, dealt to shards by their head."""
    own = turns.select(F.col("conv_id").alias("owner"), "depth", "turn", F.col("words").alias("own"))
    below = skew_join(containers, own, "owner", "left").where("depth is null or depth > level or depth = turns")
    rows = below.select("head", "owner", "depth", "level", "last", "n", F.when(F.col("depth") > F.col("level"), F.col("turn")).alias("turn"), "own")
    return rows.repartition("head").sortWithinPartitions("head", "owner", "depth").mapInArrow(_sweep, NODE)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: one container after another, from rows sorted by head, conversation and depth."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            head, turn = batch.column("head"), batch.column("turn")
            yield from zip(zip(head.field("a").to_pylist(), head.field("b").to_pylist()), batch.column("owner").to_pylist(),
                           zip(turn.field("a").to_pylist(), turn.field("b").to_pylist(), batch.column("own").to_pylist()),
                           turn.is_valid().to_pylist(), *(batch.column(c).to_pylist() for c in ("n", "level", "last")))

    nodes: list[tuple] = []
    for head, members in groupby(rows(), itemgetter(0)):
        paths = []
        for owner, own in groupby(members, itemgetter(1)):
            own = list(own)
            *_, n, level, last = own[0]
            paths.append(([turn for _, _, turn, below, *_ in own if below], owner, n))
        nodes += _nodes(sorted(paths), level, last, head)
        if len(nodes) >= 10_000:
            yield _batch(nodes)
            nodes = []
    if nodes:
        yield _batch(nodes)


def _batch(nodes: list[tuple]) -> pa.RecordBatch:
    *columns, heads = zip(*nodes)
    keys = pa.array([h and {"a": h[0], "b": h[1]} for h in heads], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "head"]
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), keys], names)


@dataclass
class _Node:
    """A node whose subtree is still being read."""

    depth: int
    words: int
    above: _Node | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: int | None = None

    def take(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n

    def close(self) -> None:
        """Complete the sums and add them to the node above."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words
        if self.above:
            self.above.take(self.conv_id, self.n_convs)
            self.above.n_children += 1
            self.above.n_leaves += self.n_leaves
            self.above.saved += self.saved


def _nodes(paths: list[tuple[list, int, int]], level: int, last: int, head: tuple[int, int]) -> Iterator[tuple]:
    """All nodes of a container, from its conversations' ``(turns below the head, owner, copies)`` in sorted order."""
    top = _Node(level, last, None)
    open_nodes, found, turns = [top], [], []
    for path, owner, n in paths:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared] == turns[shared]:
            shared += 1
        while len(open_nodes) > shared + 1:
            open_nodes[-1].close()
            found.append(open_nodes.pop())
        for *_, words in path[shared:]:
            open_nodes.append(_Node(level + len(open_nodes), words, open_nodes[-1]))
        open_nodes[-1].take(owner, n)
        open_nodes[-1].ends = owner
        turns = path
    while open_nodes:
        open_nodes[-1].close()
        found.append(open_nodes.pop())
    for x in found:
        yield (x.conv_id, x.depth, x.above and x.above.conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved, x.ends, None if x.above else head)


def _digests(members: DataFrame) -> DataFrame:
    """``(ends, ends_sha256)``: digest of the ids of equal conversations, ascending, with commas in between.

    A digest has to read its ids in order, so one task reads a group; it keeps none of them.
    """
    schema = pa.schema([("ends", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, digest = None, None
        for batch in batches:
            found = []
            for own, ids in groupby(zip(batch.column("owner").to_pylist(), batch.column("conv_id").to_pylist()), itemgetter(0)):
                text = ",".join(str(i) for _, i in ids).encode()
                if own == owner:
                    digest.update(b"," + text)
                else:
                    if digest:
                        found.append({"ends": owner, "ends_sha256": digest.hexdigest()})
                    owner, digest = own, hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist(found, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"ends": owner, "ends_sha256": digest.hexdigest()}], schema)
    return members.repartition("owner").sortWithinPartitions("owner", "conv_id").mapInArrow(run, "ends long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest id of the ``n_convs`` conversations that begin so, ``depth`` the number of turns (the
    root has none) and ``parent_conv_id`` the ``conv_id`` of the beginning without the last turn. ``n_children`` and
    ``n_leaves`` count the beginnings one turn longer, and those below (itself included) that nobody continues.
    ``saved_tokens`` are the words that need not be read again if every turn in the subtree is read once.
    ``ends_sha256`` is the digest of the ids of the conversations that end here, ascending, joined by commas.

    Turns go by ``turn``, null first; equal turn numbers go by a hash of their content. A null role or text is an
    empty one. Rows without a conv_id are left out. Ids in ``conversations`` without turns count as
    conversations that end at the root. Without any conversation the result is empty.
    """
    placed = _turns(turns)
    owners, members = _fold(placed, conversations)
    settled, heads = _burst(owners, placed, container)
    containers = reduce(DataFrame.unionByName, settled)
    alone = (F.col("owners") == 1) & (F.col("level") > 0)
    nodes = stored(_chains(containers.where(alone), placed).unionByName(_sweeps(containers.where(~alone), placed)), "nodes")

    # Burst heads add up what lies directly below them, deepest first.
    up = containers.select("head", "up").distinct()
    tops = skew_join(nodes.where("head is not null").drop("parent_conv_id"), up, "head")
    below, levels = tops, [tops]
    for depth in reversed(range(len(heads))):
        sums = below.where(F.col("depth") == depth + 1).groupBy(F.col("up").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        own = stored(skew_join(heads[depth], sums, "head").select(
            "conv_id", F.lit(depth).cast("long").alias("depth"), "n_convs", "n_children", "n_leaves",
            (F.col("saved") + (F.col("n_convs") - 1) * F.col("last")).alias("saved_tokens"), "ends", "head", "up"), "heads")
        levels.append(own)
        below = tops.unionByName(own)
    tops = reduce(DataFrame.unionByName, levels)
    if heads:
        parents = reduce(DataFrame.unionByName, [h.select(F.col("head").alias("up"), F.col("conv_id").alias("parent_conv_id")) for h in heads])
        tops = skew_join(tops, parents, "up", "left")
    else:
        tops = tops.withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = nodes.where("head is null").select(*columns, "ends").unionByName(tops.select(*columns, "ends"))
    ended = skew_join(found.where("ends is not null"), _digests(members), "ends").select(*columns, "ends_sha256")
    return ended.unionByName(found.where("ends is null").select(*columns, F.sha2(F.lit("").cast("binary"), 256).alias("ends_sha256")))
