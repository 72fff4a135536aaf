"""Shards, source mixtures and packed sequences: sums, whole groups and exact round trips."""

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from flatbed.llm.mixing import mix_sources, mixture
from flatbed.llm.packing import lengths, pack
from flatbed.llm.sharding import balanced_shards, difference
from flatbed.llm.tokens import byte_bpe

SCHEMA = "doc_id long, text string, source string, shard string"
ODD = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \n ", None, None), (None, "null id", "b", "x"), (4, "same", "b", "x"),
       (4, "same", "b", "x"), (5, "word " * 40_000, "c", "x"), (6, "don't <|endoftext|> 漢字  \t é", "c", "x")]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = ODD[:6] + [(i, "t" * (i % 89) + str(i % 400), "s", "x") for i in range(10, 1500)]
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), 7).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").encode()) + 8) for i, t, *_ in rows)
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text_crc32, r.size].add(r.shard)
    assert max(size.values()) - min(size.values()) < 20 and len(size) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_differencing_places_every_part_once():
    sums = np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]])
    places = difference(sums)
    assert sorted(map(sorted, places.tolist())) == [[0, 1]] * 5
    total = np.bincount(places[:, 0], sums[:, 0])
    assert sorted(total) == [14, 16]  # the method's known result for these numbers


def test_mixture_meets_its_targets(spark):
    rows = ODD + [(i, "w " * (i % 37), "abc"[i % 3], "x") for i in range(10, 3000)] + [(i, "w", "tiny", "x") for i in range(5000, 5005)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixture(docs).collect()
    again = mixture(docs.repartition(7)).collect()
    assert Counter(found) == Counter(again)
    words = lambda t: len((t or "").split())
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, words(t)) for i, t, *_ in rows)
    total = Counter()
    for _, text, source, _ in rows:
        total[source] += words(text)
    # a, b, c, tiny, null weigh 1, 2, 3, 1, 2; "tiny" and null stop at 3 times their words.
    left = sum(total.values()) - 3 * (total["tiny"] + total[None])
    want = {total[s]: left * w / 6 for s, w in (("a", 1), ("b", 2), ("c", 3))} | {total["tiny"]: 15.0, total[None]: 0.0}
    taken = Counter()
    for r in found:
        assert abs(r.target - want[r.source_size]) < 1e-6 and r.copies <= 3
        taken[r.source_size] += r.copies * r.size
    largest = {total[s]: max(words(t) for _, t, own, _ in rows if own == s) for s in total}
    assert all(abs(taken[s] - target) <= largest[s] for s, target in want.items())
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_copies_follow_the_prefix_sums(spark):
    """Without large documents the copies are those of a plain loop over the boundaries."""
    rows = [(i, "w " * 4, "ab"[i % 3 > 0], "x") for i in range(400)]
    found = defaultdict(list)
    for r in mixture(spark.createDataFrame(rows, SCHEMA), (1, 1)).collect():
        found[r.source_size].append(r)
    for size, own in found.items():
        step = own[0].target / size
        for offset in np.linspace(0, 1, 4001):
            boundaries = [k + (offset if k % 2 == 0 else 1 - offset) for k in range(int(step * len(own)) + 2)]
            copies = [sum(i * step < b < (i + 1) * step for b in boundaries) for i in range(len(own))]
            if Counter(copies) == Counter(r.copies for r in own):
                break
        else:
            raise AssertionError("no single offset gives these copies")
        assert abs(sum(r.copies for r in own) - step * len(own)) < 1


def test_sources_with_large_documents_meet_their_targets(spark):
    rows = [(100 * s + i, "w " * (205 if i % 30 == 0 else 5), chr(97 + s), "x") for s in range(9) for i in range(90)]
    taken, target = Counter(), {}
    for r in mixture(spark.createDataFrame(rows, SCHEMA), range(1, 10)).collect():
        source = chr(97 + r.doc_id // 100)
        taken[source] += r.size * r.copies
        target[source] = r.target
    assert all(abs(taken[s] / target[s] - 1) < 0.03 for s in target)


def test_pieces_round_trip(spark):
    found = pack(spark.createDataFrame(ODD, SCHEMA), longest=64).collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((i, tuple([*vocabulary.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, *_ in ODD)
    parts = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0
        parts[r.doc_id, r.doc_tokens].append((r.start, r.ids))
    got = Counter()
    for (doc_id, n), pieces in parts.items():
        copies = sum(start == 0 for start, _ in pieces)
        ids = [token for _, piece in sorted(pieces)[::copies] for token in piece]
        assert len(ids) == n
        got[doc_id, tuple(ids)] += copies
    assert got == want
    by_id = sorted((r.sequence_id, r.length) for r in found)
    assert [i for i, _ in by_id] == list(range(len(found)))
    assert [n for _, n in by_id] == sorted(n for _, n in by_id)


def test_long_white_space_is_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 1_100_000, "a b" + " " * 1_100_000 + "c  d", "a \n" + "\n" * 1_100_000 + "c", "é" + " \u3000" * 550_000 + "\n"):
        assert byte_bpe(folder)(text) == vocabulary.encode(text, add_special_tokens=False).ids


def test_lengths_add_up():
    assert all(sum(lengths(n, 16)) == n for n in range(100)) and lengths(45, 16) == [16, 16, 8, 4, 1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert balanced_shards(docs, 3).count() == mixture(docs).count() == mix_sources(docs).count() == pack(docs).count() == 0
