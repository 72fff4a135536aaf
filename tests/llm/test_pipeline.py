"""The corpus pipeline as a whole, on made-up rows, against its stages' own results."""

import random
from collections import Counter

import corpus_pipeline
from flatbed.llm.packing import pack
from flatbed.llm.storage import repeated


def word(pick):
    return "".join(pick.choice("abcdefghijklmn") for _ in range(6))


def write_tables(spark, folder):
    pick = random.Random(7)
    prose = lambda n: " ".join(word(pick) for _ in range(n))
    rows = [(i, prose(40), "en", "ab"[i % 2], 0) for i in range(300)]
    # A made-up insult stands for real ones; exact and near copies follow.
    rows += [(300 + i, f"{prose(15)} you blorfhead {prose(15)}", "en", "a", 0) for i in range(120)]
    rows += [(500 + i, rows[i][1].replace(" ", "  "), "en", "b", 0) for i in range(20)]
    rows += [(600 + i, rows[i][1] + " " + word(pick), "en", "b", 0) for i in range(50, 70)]
    rows += [(None, None, None, None, None), (700, "", None, "c", 0), (701, "one", "en", None, 1), rows[3], rows[3], (702, "long " * 30_000, "en", "c", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(300 <= i < 420)) for i in range(420)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_whole_pipeline(spark, tmp_path):
    folder = str(tmp_path)
    rows = write_tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept[-1], folder).write.parquet(f"{folder}/stage{i}")
        kept.append(spark.read.parquet(f"{folder}/stage{i}"))
    assert all(k.columns == docs.columns for k in kept[:-1])
    ids = [Counter(r.doc_id for r in k.collect()) for k in kept]
    texts = Counter(r[1] for r in rows)
    toxic = {i for i in ids[0] if i is not None and 300 <= i < 420}
    assert not toxic & set(ids[1]) and sum(ids[1].values()) == len(rows) - len(toxic)
    bare = {"".join((r[1] or "").split()) for r in rows if r[0] not in toxic}
    assert sum(ids[2].values()) == len(bare) and texts
    assert sum(ids[3].values()) == len(bare) - 20 and not any(i in ids[3] for i in range(650, 670))
    assert set(ids[4]) <= set(ids[3]) and max(ids[4].values()) <= 3
    columns = [c for c in kept[-1].columns if c not in ("sequence_id", "offset")]
    want = Counter(str(r) for r in pack(kept[4]).select(columns).collect())
    assert Counter(str(r) for r in kept[-1].select(columns).collect()) == want
    assert Counter(str(r) for r in corpus_pipeline.run(spark, folder).select(columns).collect()) == want


def test_rows_are_left_out_or_repeated(spark):
    from flatbed.llm.storage import mark
    rows = [(1, None, "x"), (None, "1", "x"), (1, "a", None), (1, "a", None), (1, "a", None), (2, "b", "")]
    docs = spark.createDataFrame(rows, "id long, copies string, doc string")
    given = {(1, None, "x"): 2, (None, "1", "x"): 0, (1, "a", None): 1, (2, "b", ""): 3}
    from pyspark.sql import functions as F
    number = F.when(F.col("id").isNull(), 0).when(F.col("id") == 2, 3).when(F.col("copies").isNull(), 2).otherwise(1).cast("long")
    found = repeated(docs, docs.select(mark(docs).alias("mark"), number.alias("copies")))
    assert found.columns == docs.columns
    assert Counter(tuple(r) for r in found.collect()) == Counter({r: given[r] * n for r, n in Counter(rows).items() if given[r]})
