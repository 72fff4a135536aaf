"""Personal data in text, and the words that give it away.

Mail and IP addresses, card and phone numbers are found by pattern. Words near them can disclose them all the
same: a name that stands beside one mail address wherever that occurs, and hardly anywhere else. How much a
word reveals is measured over the whole corpus. An address that ``c`` of ``N`` texts contain carries
``log(N / c)`` of information; the pointwise mutual information of word and address says how much of it
the word gives away. Words above one threshold are generalised, above a higher one removed.

Evidence takes several texts. Copies of one text repeat every word around an address, which says nothing
about any of them, so a word must also stand by the address far more often than that address's other
neighbours do.

All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatbed.llm.storage import numbered, stored
from flatbed.operators.skew import skew_join
from flatbed.sources.parquet import read_table

# Matches start where a run of the first class starts or where the last match ended, so that long runs are read
# once; possessive quantifiers keep the longest match and never retry a shorter one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: Characters on either side of an address in which words count as near it.
NEAR = 80
#: Texts in which a word has to stand near an address before it counts as evidence.
SUPPORT = 3
#: How many times as often as the address's other neighbours a telling word stands there.
LIFT = 2.0
#: Share of an address's information from which a word is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.75, 0.9
#: Characters rewritten at a time.
PIECE = 4_000
NOT_WORD = r"[^\p{L}\p{N}]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one indeed."""
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _matches(kind: str, text: Column) -> Column:
    """All matches of a kind in order: what lies between them in characters, their length and, if they hold, value and surroundings."""
    between = F.split(text, PATTERNS[kind], -1)
    value = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))

    def one(pair: Column, i: Column) -> Column:
        found, before, after = pair["value"], pair["before"], pair["after"]
        told = F.struct((F.lower(found) if kind == "email" else _digits(found) if kind != "ip" else found).alias("value"),
                        F.right(before, F.lit(NEAR + 1)).alias("before"), F.left(after, F.lit(NEAR + 1)).alias("after"))
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.char_length(before).alias("gap"),
                        F.char_length(found).alias("length"), F.when(_holds(kind, found), told).alias("told"))
    zipped = F.arrays_zip(value.alias("value"), F.slice(between, 1, F.size(value)).alias("before"), F.slice(between, 2, F.size(value)).alias("after"))
    return F.transform(zipped, one)


def _mentions(found: DataFrame) -> DataFrame:
    """``(row, kind, start, end, value, before, after)`` of all matches that hold."""
    each = found.select("row", F.inline("matches"))
    order = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    return each.select("*", end.alias("end")).where("told is not null").select(
        "row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "told.*")


def _words_near(mentions: DataFrame) -> DataFrame:
    """``(row, address, term, start, end)``: whole words within ``NEAR`` characters of a mention."""
    def words(side: str, origin: Column) -> Column:
        parts = F.split(F.col(side), NOT_WORD, -1)

        def place(word: Column, i: Column) -> Column:
            at = F.char_length(F.array_join(F.slice(parts, F.lit(1), i), " ")) + F.when(i > 0, 1).otherwise(0)
            cut = at == 0 if side == "before" else at + F.char_length(word) == F.char_length(side)
            whole = (F.char_length(word) > 1) & ~(cut & (F.char_length(side) > NEAR))
            return F.when(whole, F.struct(F.lower(word).alias("term"), (origin + at).alias("start"), (origin + at + F.char_length(word)).alias("end"),
                                          word.alias("word")))
        return F.filter(F.transform(parts, place), lambda x: x.isNotNull())
    both = F.concat(words("before", F.col("start") - F.char_length("before")), words("after", F.col("end")))
    return mentions.select("row", "address", F.inline(both))


def _telling_terms(texts: DataFrame, near: DataFrame, addresses: DataFrame, total: int) -> DataFrame:
    """``(pair, told)``: address and term, and the share of the address's information that the term gives away."""
    joint = stored(near.select("row", "address", "term").distinct().groupBy("address", "term").agg(F.count("*").alias("joint")), "joint")
    # How often a random neighbour of the address stands near it.
    usual = joint.groupBy("address").agg((F.sum(F.col("joint") * F.col("joint")) / F.sum("joint")).alias("usual"))
    suspects = skew_join(skew_join(joint.where(F.col("joint") >= SUPPORT), usual, "address"), addresses, "address").where(
        F.col("joint") >= LIFT * F.col("usual"))
    terms = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), NOT_WORD + "+"))).alias("term"))
    counted = skew_join(stored(suspects, "suspects"), terms.groupBy("term").agg(F.count("*").alias("texts")), "term")
    mutual = F.log(F.lit(float(total)) * F.col("joint") / (F.col("mentioned") * F.col("texts")))
    return counted.select(F.struct("address", "term").alias("pair"), (mutual / F.log(F.lit(float(total)) / F.col("mentioned"))).alias("told"))


def _spans(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All ``(row, doc_id)``, and ``(row, kind, start, end, label)`` of what to hide in them."""
    text = F.coalesce("text", F.lit(""))
    found = stored(rows.select("row", "doc_id", F.concat(*[_matches(kind, text) for kind in PATTERNS]).alias("matches")), "matches")
    mentions = stored(_mentions(found).withColumn("address", F.struct("kind", "value")), "mentions")
    known = (mentions.select("row", "address").distinct().groupBy("address").agg(F.count("*").alias("mentioned"))
                     .where(F.col("mentioned") >= SUPPORT))
    addresses = stored(known, "addresses")
    near = stored(_words_near(skew_join(mentions, addresses.select("address"), "address", "left_semi")), "near")
    telling = _telling_terms(rows.select(text.alias("text")), near, addresses, found.count()).where(F.col("told") >= GENERALISE)
    general = F.when(F.col("word").rlike(r"^\p{N}+$"), "[number]").when(F.col("word").rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
    terms = (skew_join(near.withColumn("pair", F.struct("address", "term")), telling, "pair")
             .groupBy("row", "start", "end").agg(F.max("told").alias("told"), F.first("word").alias("word"))
             .select("row", F.lit(KINDS.index("term")).alias("kind"), "start", "end",
                     F.when(F.col("told") >= REMOVE, "").otherwise(general).alias("label")))
    names = F.array(*[F.lit(f"[{kind}]") for kind in PATTERNS])
    base = mentions.select("row", "kind", "start", "end", F.get(names, F.col("kind")).alias("label"))
    return found.select("row", "doc_id"), stored(base.unionByName(terms), "spans")


def disclosures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every input row: what discloses somebody, ordered by kind, then start.

    A span has ``kind`` (email, ip, card, phone or term), ``start`` and ``end`` in characters and the ``label`` that should take its
    place: empty for a word to remove. A null or empty text has none. Null or repeated ids are rows like others; repeated
    rows count as texts of their own. An empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ids, spans = _spans(rows)
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "label"))).alias("spans"))
    named = F.transform("spans", lambda x: F.struct(F.get(F.array(*[F.lit(k) for k in KINDS]), x["kind"]).alias("kind"),
                                                    x["start"].alias("start"), x["end"].alias("end"), x["label"].alias("label")))
    return skew_join(ids, listed.select("row", named.alias("spans")), "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:bigint,end:bigint,label:string>>")).alias("spans"))


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with everything that discloses somebody replaced by its label or removed from the text.

    Texts without such spans stay as they are, null ones too. Long texts are rewritten in pieces.
    """
    table = numbered(docs, "documents")
    rows = table.select("row", F.lit(None).alias("doc_id"), F.col("doc")[text_column].alias("text"))
    _, spans = _spans(rows)
    parts = spans.select("row", F.explode(F.sequence(F.floor(F.col("start") / PIECE), F.floor((F.col("end") - 1) / PIECE))).alias("part"), "start", "end", "label")
    offset = F.col("part") * PIECE
    local = parts.groupBy("row", "part").agg(F.sort_array(F.collect_list(F.struct(
        F.greatest(F.col("start") - offset, F.lit(0)).cast("int").alias("start"), F.least(F.col("end") - offset, F.lit(PIECE)).cast("int").alias("end"),
        F.when(F.col("start") >= offset, F.col("label")).otherwise("").alias("label")))).alias("spans"))
    touched = skew_join(rows, spans.select("row").distinct(), "row", "left_semi")
    pieces = touched.select("row", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("part", "piece"))
    piece = F.col("piece")

    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        kept = F.concat(done["text"], F.substring(piece, done["at"] + 1, start - done["at"]))
        # Of overlapping spans the first gives the label.
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(kept, F.when(span["start"] >= done["at"], span["label"]).otherwise("")).alias("text")))
    key = F.struct("row", F.col("part").cast("long").alias("part"))
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rewritten = F.aggregate("spans", begun, step, lambda done: F.concat(done["text"], F.substring(piece, done["at"] + 1, F.lit(PIECE))))
    joined = skew_join(pieces.withColumn("key", key), local.select(key.alias("key"), "spans"), "key", "left").select(
        "row", "part", F.when(F.col("spans").isNull(), piece).otherwise(rewritten).alias("piece"))
    whole = joined.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "piece"))).alias("pieces")).select(
        "row", F.array_join("pieces.piece", "").alias("clean"))
    return (skew_join(table, whole, "row", "left")
            .select(F.col("doc").withField(text_column, F.coalesce("clean", F.col("doc")[text_column])).alias("doc")).select("doc.*"))


def run_disclosure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and telling words in all documents, with counts and a checksum of what the patterns found."""
    found = disclosures(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
