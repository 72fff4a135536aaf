"""Personal data against Python's patterns, and telling words, on made-up texts."""

import random
import re
from collections import Counter

from flatbed.llm.disclosure import disclosures, sanitise

SCHEMA = "doc_id long, text string, row string, spans string"
KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def spans(text):
    return [(kind, m.start(), m.end()) for kind, p in KINDS.items() for m in re.finditer(p, text or "") if holds(kind, m[0])]


def test_patterns_match_python(spark):
    pick = random.Random(1)
    # Made-up addresses and numbers, whole, broken and run together.
    parts = ["a@b.c", "x_y@d-e.f.g", "@", ".", "..", "1.2.3.4", "256.1.1.1", "0010.2.3.255.9", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (132) 555-1352",
             "+12", " ", "-", "é", "😀", "\n", "word", "7", "+", "5500005555555559", "_", "b.c@d.e"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "0" * 500 + ".1.2.3", "9" + "0" * 500 + ".1.2.3"]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, "a@b.c", None, None), (3, texts[3], "x", "x")]
    found = disclosures(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    got = Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans if s.kind != "term")) for r in found)
    assert got == Counter((i, tuple(spans(t))) for i, t, *_ in rows)


def test_long_runs_take_no_longer(spark):
    n = 300_000
    rows = {"a" * n: [], "a.b" * n + "@": [], "1." * 8: [(1, 0, 7), (1, 8, 15)], "x@y" + ".z" * n: [(0, 0, 3 + 2 * n)], "0" * n + ".1.2.3": [(1, 0, n + 6)],
            "+1" + " " * n: [], "a@b.c " * 5_000: [(0, 6 * i, 6 * i + 5) for i in range(5_000)]}
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(rows)], SCHEMA)
    got = {r.doc_id: [(list(KINDS).index(s.kind), s.start, s.end) for s in r.spans if s.kind != "term"] for r in disclosures(docs).collect()}
    assert got == dict(enumerate(rows.values()))


def corpus():
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdefghijklm") for _ in range(5))
    common = [word() for _ in range(40)]
    prose = lambda n: " ".join(pick.choice(common) if pick.random() < 0.7 else word() for _ in range(n))
    rows = [prose(40) for _ in range(300)]
    # A made-up person: the name stands by the mail address wherever that occurs, and once alone.
    rows += [f"{prose(30)} Quentina: q.tester@mail.example, {prose(30)}" for _ in range(8)] + [f"{prose(20)} Quentina {prose(9)}"]
    # Near copies of one text around another address tell nothing.
    copied = prose(60).split()
    for i in range(40):
        copied[pick.randrange(60)] = word()
        rows.append(" ".join([*copied[:30], "copy@mail.example", *copied[30:]]))
    return rows


def test_telling_words_are_hidden(spark):
    rows = [(i, t, "x", "x") for i, t in enumerate(corpus())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    terms = {(rows[r.doc_id][1][s.start:s.end], r.doc_id) for r in disclosures(docs).collect() for s in r.spans if s.kind == "term"}
    assert terms == {("Quentina", i) for i in range(300, 308)}
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    for i, text, *_ in rows:
        want = text.replace("q.tester@mail.example", "[email]").replace("copy@mail.example", "[email]")
        assert clean[i] in ((want.replace("Quentina", ""), want.replace("Quentina", "[name]")) if 300 <= i < 308 else (want,))


def test_long_texts_are_rewritten_in_pieces(spark):
    long = "é" * 3_995 + " ann@mail.example 10.0.0.1 " + "x" * 9_000 + " +1 (132) 555-1352"
    rows = [(1, long, "x", "x"), (2, None, "x", None), (3, "", None, "x"), (4, "no data", "x", "x"), (4, "no data", "x", "x"), (5, "4111 1111 1111 1111 a@b.c", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    want = [(1, "é" * 3_995 + " [email] [ip] " + "x" * 9_000 + " [phone]", "x", "x"), *rows[1:5], (5, "[card] [email]", "", "")]
    assert Counter(tuple(r) for r in clean.collect()) == Counter(want)
    assert disclosures(docs.limit(0)).count() == sanitise(docs.limit(0)).count() == 0
