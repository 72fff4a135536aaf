"""Operators that judge or count single texts, and web archives, on rows made up here."""

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from flatbed.llm import textblocks, warc
from flatbed.llm.importance import resample
from flatbed.llm.lexicon import Matcher, choose, fold
from flatbed.llm.quality_rules import quality
from flatbed.llm.toxicity import drop_toxic, learn
from flatbed.llm.wordpiece import PieceCounter, token_counts

ODD = [None, "", " \n", "a", "A b", "x " * 50_000]


def prose(pick, n):
    return " ".join(pick.choice(["the river", "old houses", "a green hill", "people walk", "in the morning", "some bread",
                                 "we read", "long letters", "about winter", "and music"]) for _ in range(n))


@pytest.mark.parametrize("piece", [64, 1 << 20])
def test_words_and_shingles(monkeypatch, piece):
    monkeypatch.setattr(textblocks, "PIECE", piece)
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choice("aB \n\tÉc") for _ in range(pick.randint(0, 60))) for _ in range(500)]
    seen = {}
    for block in textblocks.blocks(pa.array(texts), size=500):
        sets = textblocks.shingle_sets(block, 3)
        for i in range(len(block)):
            words = re.findall(r"[^ \t-\r]+", (texts[block.at + i] or "").replace("B", "b").replace("A", "a"))
            want = frozenset(tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))) if words else frozenset()
            values = sets.values[sets.bounds[i]:sets.bounds[i + 1]]
            assert len(values) == len(want) and seen.setdefault(want, values.tobytes()) == values.tobytes()
    assert len(set(seen.values())) == len(seen)


def test_quality_counts_and_bands(spark):
    pick = random.Random(2)
    good = [prose(pick, 60) for _ in range(60)]
    # Made-up junk: text that only looks like words to a computer.
    junk = ["".join(pick.choice("qxzjvwk#%&7") for _ in range(9)) + " " for _ in range(60)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100, "".join(junk), "en"), (101, "one line here\n" * 9, "en")]
    rows += [(200 + i, t, None) for i, t in enumerate(ODD)] + [rows[0], (None, good[1], "en")]
    found = quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()

    def counts(text):
        words = re.findall(r"[^ \t-\r]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        covered = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(tuple(r[n] for n in names) for r in found) == Counter((i, *counts(t)) for i, t, _ in rows)
    kept = {r.doc_id: r.kept for r in found}
    failed = {r.doc_id: r.base_failed for r in found}
    assert not kept[100] and not failed[100] and failed[101] and all(failed[200 + i] for i in range(len(ODD)))
    assert all(kept[i] or failed[i] for i in range(60)) and any(kept.values())


def test_few_words_shuffled_at_length_are_not_kept(spark):
    pick = random.Random(5)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Words of one token and equal length, so that only the variety of words differs.
    words = [p[1:] for p in map(model.id_to_piece, range(model.vocab_size())) if re.fullmatch("▁[a-z]{4}", p)][:300]
    rows = [(i, " ".join(pick.choices(words, k=400)), "en") for i in range(40)]
    rows += [(100, " ".join(pick.choices(words[:25], k=400)), "en"), (101, " ".join(words[:12]), "en")]
    found = {r.doc_id: r for r in quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].kept for i in (*range(40), 101))
    assert not found[100].base_failed and not found[100].kept


def test_toxic_words_are_learned_even_in_disguise(spark):
    pick = random.Random(3)
    # A made-up insult stands for real ones.
    texts = [(i, prose(pick, 20) + (" you blorfhead " + prose(pick, 5)) * (i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    model = learn(docs, labels)
    rest = drop_toxic(docs.where("doc_id >= 300"), model)
    assert {r.doc_id for r in rest.collect()} == {i for i in range(300, 400) if i % 4}
    odd = [(0, "a BL0RFHEAD."), (1, "а blоrfheаd!"), (2, None), (3, ""), (4, prose(pick, 5000)), (5, "unblorfheaded")]
    scores = {r.doc_id: r.s for r in spark.createDataFrame(odd, "doc_id long, text string").select("doc_id", model.score()("text").alias("s")).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and all(0 <= scores[i] < 0.3 for i in (2, 3, 4, 5))
    assert drop_toxic(docs, learn(docs, labels.where("toxic = 0"))).count() == 400
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_large_lexicons_keep_their_exceptions():
    # Made-up stems that only bad texts have, each with one longer word that good texts use.
    stems = [f" {a}{b}{c}x" for a in "bcdfghjklmnpqrstvw" for b in "aeiou" for c in "abcdefghijklmnopqrstuvwxyzäöüßéèêñçáíóúàâîôûœæøåëïÿþðłşğıč"]
    counts = [(s, 500, 1) for s in stems] + [(s + "yz", 0, 400) for s in stems]
    lexicon = choose(counts, 1000, 1000)
    assert len(stems) > 4_500 and len(lexicon) == 2 * len(stems)
    assert all(lexicon[s] > 1 and lexicon[s + "yz"] == 0 for s in stems)


def test_neighbouring_entries_all_count():
    matcher = Matcher({" trash can ": 0.0, " scum": 2.0, " oaf ": 1.0, " trash": 4.0})
    for text, total in (("the trash can scum", 2), ("oaf oaf, scummy", 4), ("trash can trash can", 0), ("trash cans", 4), ("scum", 2)):
        assert matcher.total(fold(text)) == total, text


def test_resampling_prefers_texts_like_the_target(spark):
    pick = random.Random(4)
    rows = [(i, prose(pick, 30) if i % 2 else " ".join(pick.choice("xyz") * 3 for _ in range(60))) for i in range(300)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD)] + [(None, "the river"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,)], "id long")
    found = resample(docs, target, share=0.4).collect()
    kept = [r.doc_id for r in found if r.kept]
    assert len(found) == len(rows) and len(kept) == int(0.4 * len(rows))
    assert sum(1 for i in kept if i is None or i % 2) >= 0.95 * len(kept)
    assert Counter(found) == Counter(resample(docs.repartition(5), target, share=0.4).collect())
    few = [r.doc_id for r in resample(docs, target, share=0.4, targets=25).collect() if r.kept]  # learnt from half of them
    assert len(few) == len(kept) and sum(1 for i in few if i is None or i % 2) >= 0.9 * len(few)
    assert resample(docs.limit(0), target, share=0.4).count() == 0


def test_greedy_pieces():
    vocabulary = ["▁", "▁a", "▁ab", "▁abcd", "b", "c", "cd", "bcx", "d", "x", "bc", "cdxy"]

    def greedy(word):
        count, rest = 0, "▁" + word
        while rest:
            size = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary), None)
            count, rest = count + (1 if size else len(rest[0].encode())), rest[size or 1:]
        return count
    counter, pick = PieceCounter(vocabulary), random.Random(1)
    for _ in range(5000):
        word = "".join(pick.choice("abcdxyé漢") for _ in range(pick.randint(1, 9)))
        assert counter(word) == greedy(word), word
    assert counter("a漢b") == 5  # a piece, three bytes, a piece


def test_token_counts_of_odd_texts(spark):
    found = token_counts(spark.createDataFrame([(None, t) for t in ODD], "doc_id long, text string")).collect()
    assert [r.n_words for r in found] == [0, 0, 0, 1, 2, 50_000] and all(r.n_tokens >= r.n_words for r in found)


PAGES = [(1, "http://a/1", "x" * 2000), (3, "http://a/3", "x" * 2000), (2, None, "x" * 2000), (4, "u\r\nWARC/1.1", "small"), (5, "u", "small"),
         (None, "u", "x" * 2000), (6, "u", None), (7, "u", "é" * 600), (7, "u", "é" * 600), (8, "u", "WARC/1.1\r\n\r\n" * 300)]


def test_archives_round_trip(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), path)
    found = warc.read_archives(spark, path).collect()
    assert all(r.problem is None for r in found)
    payload = lambda t: (t or "").encode()
    want = Counter((None if i is None else str(i), len(payload(t)), hashlib.sha1(payload(t)).hexdigest(),
                    "revisit" if t == "x" * 2000 and i != 3 else "response", "3" if t == "x" * 2000 and i != 3 else None) for i, _, t in PAGES)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == want
    assert all(r.payload is None if r.record_type == "revisit" else hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in found)


@pytest.mark.parametrize("plain", [False, True])
def test_salvage_recovers_what_follows_damage(plain):
    records = [warc.make_record(i, "u", np.random.default_rng(i).bytes(3000), None, "2024-01-01T00:00:00Z", False) for i in range(6)]
    if plain:
        records = [gzip.decompress(r) for r in records]
    starts = np.cumsum([0, *map(len, records)]).tolist()
    data = bytearray(b"".join(records))
    data[starts[1] + 700] ^= 0xFF  # deliberately corrupted: one byte in record 1
    del data[starts[4] - 50:starts[4] + 10]  # and a hole over the border of records 3 and 4
    parts = list(warc.salvage(bytes(data)))
    assert [p.fields["warc-record-id"] for p in parts if p.fields] == [f"<urn:page:{i}>" for i in (0, 2, 5)]
    gaps = [(p.start, p.end) for p in parts if p.problem]
    assert gaps == [(starts[1], starts[2]), (starts[3], starts[5] - 60)]
    assert parts[0].start == 0 and all(a.end == b.start for a, b in zip(parts, parts[1:])) and parts[-1].end == len(data)


def test_long_pages_are_written_and_read_in_pieces(spark, tmp_path, caplog):
    pages = [(i, "u", np.random.default_rng(i).bytes(1_500_000).hex()) for i in range(8)]
    whole, damaged = tmp_path / "whole", tmp_path / "damaged"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(whole))
    files = sorted(whole.glob("part-*"))
    assert b"".join(f.read_bytes() for f in files).count(warc.EMPTY_MEMBER) < len(pages)
    damaged.mkdir()
    for file in files:
        data = bytearray(file.read_bytes())
        data[1000] ^= 0xFF  # deliberately corrupted: one byte in the first record of each file
        (damaged / file.name).write_bytes(data)
    parts = warc.read_archives(spark, str(damaged)).drop("payload").cache()
    assert "No valid record in" not in caplog.text
    found = warc.valid_records(parts).collect()
    assert len(found) == len(pages) - len(files) and f"in {len(files)} gaps" in caplog.text
    want = {str(i): hashlib.sha1(text.encode()).hexdigest() for i, _, text in pages}
    assert all(want[r.page_id] == r.payload_digest and r.payload_bytes == 3_000_000 for r in found)
