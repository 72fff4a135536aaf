"""Exact and near duplicates against brute force on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from flatbed.llm import exact_duplicates as exact_duplicates_module
from flatbed.llm import fuse
from flatbed.llm.exact_duplicates import _maybe_in, DigestClash, compare_bytes, drop_exact_duplicates, exact_duplicates
from flatbed.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, row long, shape string"


def made_up_rows():
    """Near copies in chains, copies with other white space, odd texts, repeated rows and ids, clashing columns."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(12):
        words = [word() for _ in range(pick.choice([12, 60, 200]))]
        for _ in range(pick.randint(1, 12)):
            rows.append(" ".join(words))
            if pick.random() < 0.7:
                words = list(words)
                words[pick.randrange(len(words))] = word()
    rows += [None, "", "  \n", "one", "One", "two words", "two  words", "x " * 30_000, "x " * 30_001, "é ß", "é ß"]
    table = [(1000 - i, text, i % 3, "a") for i, text in enumerate(rows)]
    return table + [table[0], table[5], (None, rows[3], 1, None), (None, "lone", 1, None), (7, "first", 1, ""), (7, "second", 1, "")]


def components(rows, width, percent):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), len(set(group))


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates(spark, width, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want, groups = components(rows, width, percent)
    found = near_duplicates(docs, width, percent).select("doc.doc_id", "n_shingles", "component_id", "stays").collect()
    assert Counter(tuple(r)[:3] for r in found) == want
    assert sum(r.stays for r in found) == groups
    if width == 5:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns and kept.count() == groups


def test_exact_duplicates(spark):
    rows = made_up_rows()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = Counter((own[3], min(group)[3], len(group), hashlib.sha256(bare.encode()).hexdigest())
                   for bare, group in groups.items() for own in group)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for deliveries in (1, 2, 3):
        found = exact_duplicates(docs, deliveries).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
        assert sum(r.stays for r in found) == len(groups)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_bytes_are_compared_in_exact_buckets(spark):
    texts = spark.createDataFrame([("a b",), ("ab",), ("c",), (None,)], "text string")
    digest = lambda text: hashlib.sha256(text.encode()).digest()
    compare_bytes(texts, spark.createDataFrame([(digest("ab"),), (digest(""),)], "digest binary"))
    # No two texts with one digest are known, so a cut-off digest stands for it.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exact_duplicates_module, "_digest", lambda text: (F.coalesce(text, F.lit("")), F.lit(b"same")))
        with pytest.raises(DigestClash):
            compare_bytes(texts, spark.createDataFrame([(b"same",)], "digest binary"))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == exact_duplicates(docs).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 3000])
def test_filter_finds_all_keys_and_few_others(size):
    pick = np.random.default_rng(size)
    keys = np.unique(pick.integers(0, 1 << 62, size, dtype=np.uint64))
    built = fuse.build(keys)
    assert fuse.contains(built, keys).all()
    assert fuse.contains(built, pick.integers(1 << 62, 1 << 63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_the_bitmap_loses_no_digest(spark):
    digests = spark.range(20000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), "id")
    found = digests.where("id % 7 = 0").select("digest")
    left = {r.id for r in _maybe_in(digests, found).select("id").collect()}
    assert {i for i in range(20000) if i % 7 == 0} <= left and len(left) < 2900
    assert _maybe_in(digests, found.limit(0)).isEmpty()
