"""Document fingerprints from closed syncmers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words, and single characters of scripts written without blanks.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
LETTERS = rf"[{UNSPACED}]|[^\x09-\x0D\x20{UNSPACED}]+"
WORDS = r"[^\x09-\x0D\x20]+"
# All characters of unspaced scripts come after this range, so most texts take the faster pattern.
LATE = r"[^\x{0000}-\x{0DFF}]"
LAST = (1 << 63) - 1


def short(h: Column) -> Column:
    """The upper 31 bits of a 64-bit hash."""
    return F.shiftrightunsigned(h, 33).cast("int")


def with_anchors(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: all closed syncmers of the text in order, each with ``position``, its first word's number from 0, and ``hash``.

    The letters are words and a k-mer is three of them. It is a closed syncmer if the smallest hash of a single
    word, its inner substring, stands first or last. That depends on the three words alone, so an edit changes
    only the anchors that it touches. A text with words but no syncmer has one anchor over all its words.
    """
    h = F.col("_h")
    letters = F.when(F.col(text).rlike(LATE), F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).otherwise(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)))
    words = docs.withColumn("_h", F.transform(letters, lambda w: F.xxhash64(w)))

    def anchor(x: Column, i: Column) -> Column:
        first, middle = F.get(h, i - 2), F.get(h, i - 1)
        return F.when((i > 1) & (F.least(first, x) <= middle), F.struct((i - 2).alias("position"), short(F.xxhash64(first, middle, x)).alias("hash")))

    whole = F.array(F.struct(F.lit(0).alias("position"), short(F.xxhash64(h)).alias("hash")))
    found = words.withColumn(out, F.array_compact(F.transform(h, anchor)))
    return found.withColumn(out, F.when((F.size(out) == 0) & (F.size(h) > 0), whole).otherwise(F.col(out))).drop("_h")


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` and ``hash`` of every anchor; a join by ``hash`` finds and locates shared passages."""
    found = with_anchors(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")), "_text", "_anchors")
    # The plain inline() filters by the size of its input first, and so would make the anchors twice.
    return found.select("doc_id", F.inline_outer("_anchors")).where("hash is not null")


def as_text(found: str) -> Column:
    """The fingerprint: the different hashes of all anchors in hexadecimal, in order of their first places."""
    return F.array_join(F.transform(F.array_distinct(F.col(found)["hash"]), F.hex), " ")


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all in both fingerprints; 1 for two texts without words."""
    x, y = F.col(a)["hash"], F.col(b)["hash"]
    every = F.size(F.array_union(x, y))
    return F.when(every > 0, F.size(F.array_intersect(x, y)) / every).otherwise(F.lit(1.0))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each whole text; equal texts have equal ones."""
    found = with_anchors(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")), "_text", "_own")
    return found.select("doc_id", as_text("_own").alias("fingerprint"))


def next_document(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Adds ``next``: a struct of ``columns`` of the document with the next ``doc_id`` (after the last: the first).

    Documents are dealt to ``parts`` ranges of ids, and the first of each range also goes to the range before it,
    so that no task sees more than one range. Null ids come last; rows that repeat an id follow each other.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    cuts = sorted(set(docs.select(key.cast("double").alias("k")).approxQuantile("k", [i / parts for i in range(1, parts)], 0.1 / parts)))
    bounds = F.array(*(F.lit(int(c)) for c in cuts)).cast("array<long>")
    ranged = docs.withColumn("_key", key).withColumn("_range", F.size(F.filter(bounds, lambda c: c <= F.col("_key"))))
    firsts = sorted((r["_range"], r["first"]) for r in ranged.groupBy("_range").agg(F.min("_key").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guest = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("_key")) if before else F.lit(None)
    places = F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")), F.struct(guest.cast("int").alias("at"), F.lit(True).alias("guest")))
    dealt = ranged.select("*", F.explode(F.filter(places, lambda p: p["at"].isNotNull())).alias("_place")).select("*", "_place.*").drop("_place", "_range")
    order = Window.partitionBy("at").orderBy("guest", "_key", *columns)
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not guest").drop("at", "guest", "_key")


def edit_report(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    The edited text has its last quarter replaced by the start of the next document. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, the text's ``anchors``, and its likeness to the edited
    text (``near_edited``) and to the next document (``near_next``). A null text counts as empty; extra
    columns are ignored.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    n = F.length("_text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("_text", F.lit(1), n - quarter), F.substr("next._text", F.lit(1), quarter))
    rows = next_document(own, ["_text"], parts).select(
        "doc_id", "_text", n.cast("long").alias("n_chars"), F.col("next._text").alias("_after"), edited.alias("_edited"))
    for text, out in (("_text", "_own"), ("_after", "_next"), ("_edited", "_new")):  # anchors are larger than texts, so they are made after the exchange
        rows = with_anchors(rows, text, out)
    return rows.select(
        "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), as_text("_own").alias("fingerprint"), F.col("_own").alias("anchors"),
        as_text("_new").alias("edited_fingerprint"), likeness("_own", "_new").alias("near_edited"), likeness("_own", "_next").alias("near_next"))
