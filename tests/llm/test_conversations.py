"""The prefix trie of conversations against a plain nested loop, on made-up turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from flatbed.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie(rows, ids=()):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talks.get(c, ()))) for c in {*talks, *ids}}
    members = defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for d in range(len(talk) + 1):
            members[talk[:d]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    below = lambda p: [q for q in members if q[:len(p)] == p]
    saved = lambda p: (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], sum(not children[q] for q in below(p)),
                    sum(map(saved, below(p))), hashlib.sha256(",".join(str(c) for c in m if talks[c] == p).encode()).hexdigest())
                   for p, m in members.items())


def made_up(pick, n):
    rows = [(None, 0, "user", "no id", "x"), (900, None, "user", "null turn first", "x"), (900, 0, None, None, None), (901, 5, "a", "b c", ""),
            (901, 7, "a", "b c", ""), (902, 0, "user", "long " * 5000, "x")]
    for c in range(n):
        if pick.random() < 0.4:
            talk = [("user", "hello there"), ("assistant", "hi")] * 3
        else:
            talk = [(pick.choice("ab"), pick.choice(["one", "two words", "", "three of them"])) for _ in range(pick.randrange(6))]
        rows += [(c, i * 2, role, text, "x") for i, (role, text) in enumerate(talk)]
    return rows + [(903, i, "user", f"turn {i}", "x") for i in range(70)]


@pytest.mark.parametrize("container", [1, 20, 100_000])
def test_trie(spark, container):
    rows = made_up(random.Random(container), 120)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(950,), (None,), (3,)], "conv_id long"), container)
    assert Counter(tuple(r) for r in found.collect()) == trie(rows, [950, 3])


def test_trie_of_little(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    empty = hashlib.sha256(b"4").hexdigest()
    assert [tuple(r) for r in prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1, 0, empty)]
    one = [(1, i, "user", "w w", "x") for i in range(9)]
    for container in (1, 100):
        assert Counter(tuple(r) for r in prefix_trie(spark.createDataFrame(one, SCHEMA), container=container).collect()) == trie(one)
