"""URL filter: rules for known hosts, and for all others two character models, of accepted and of rejected URLs."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import work_path

# A rule fits its host and all subdomains, if the URL's path begins with the rule's.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
PARTS = r"://([^/?#]*)([^?#]*)"
ORDER = 5
START = "\x02"
UNSEEN = 0.001
STEPS = 100


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``verdict`` and ``rule``; null without one."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        known = F.endswith(F.concat(F.lit("."), F.col("host")), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        fits = F.when(known, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fits)
    return fits


def windows(texts: DataFrame) -> DataFrame:
    """A row for each character of ``part`` with the ``gram`` that it ends; marks stand before the first."""
    padded = F.concat(F.lit(START * (ORDER - 1)), F.col("part"))
    return texts.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("part")))).withColumn("gram", F.substr(padded, F.col("at"), F.lit(ORDER))).drop("at")


def gram_scores(grams: DataFrame) -> DataFrame:
    """For each ``gram`` the log ratio of its last character's probability in accepted and in rejected URLs.

    ``grams`` has their counts ``good`` and ``bad``. In either model a character's share after the characters
    before it is mixed with its share after one character less, the more so the more different characters have
    followed there (Witten-Bell). Where a model has never seen what comes before, the shorter context decides.
    """
    shorter = None
    for order in range(1, ORDER + 1):
        now = grams.groupBy(F.right("gram", F.lit(order)).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        # A context is followed by at most as many grams as there are characters.
        after = Window.partitionBy(F.substr("gram", F.lit(1), F.lit(order - 1)))
        mixed = now.withColumns({
            "good_all": F.sum("good").over(after), "good_kinds": F.count_if(F.col("good") > 0).over(after),
            "bad_all": F.sum("bad").over(after), "bad_kinds": F.count_if(F.col("bad") > 0).over(after)})
        if shorter is None:
            mixed = mixed.withColumns({"p_good": F.lit(UNSEEN), "p_bad": F.lit(UNSEEN)})
        else:
            mixed = mixed.withColumn("end", F.right("gram", F.lit(order - 1))).join(shorter, "end")
        shorter = mixed.select(F.col("gram").alias("end"), *(
            F.when(F.col(f"{m}_all") > 0, (F.col(m) + F.col(f"{m}_kinds") * F.col(f"p_{m}")) / (F.col(f"{m}_all") + F.col(f"{m}_kinds")))
            .otherwise(F.col(f"p_{m}")).alias(f"p_{m}") for m in ("good", "bad")))
    return shorter.select(F.col("end").alias("gram"), (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def best_cut(known: DataFrame) -> float:
    """The ``score`` that best parts accepted from rejected URLs, each side counting as a whole; 0 if there is only one side.

    Scores are counted in steps of a hundredth between -10 and 10, so a bounded number of counts decides.
    """
    step = F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)) * STEPS).cast("int")
    counts = known.groupBy(step.alias("step")).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("step").collect()
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return 0.0
    best, cut, gain = 0.0, counts[0]["step"], 0.0
    for row, after in zip(counts, counts[1:]):
        gain += row["bad"] / bad - row["good"] / good
        if gain > best:
            best, cut = gain, (row["step"] + after["step"]) / 2
    return cut / STEPS


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, held_out: int = 5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` (allow or block) and ``score`` of every page's ``url``.

    Where rules fit, the longest decides. The other URLs are judged by what the rules teach: variable-order
    character models of the accepted and of the rejected URLs give each URL the mean log ratio of its characters.
    One in ``held_out`` of the URLs under rules is kept from the models and sets the score from which a URL passes.

    All counts are taken over all pages, and grow with them. Host and path are scored apart, each different one
    once. A URL that is null or has no ``://`` has an empty host and path and the score 0, as has every URL if no
    rule accepts or none rejects anything. Repeated rows are judged each; other columns are ignored.
    """
    spark, folder = pages.sparkSession, work_path(pages.sparkSession, "urls", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")  # joins are then planned by its size
        return spark.read.parquet(f"{folder}/{name}")

    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("_by", longest_rule(rules))
    urls = urls.select("page_id", "host", "path", "_by.rule", F.col("_by.verdict").alias("ruled"))
    taught = F.col("ruled").isNotNull() & (F.pmod(F.xxhash64("host", "path"), F.lit(held_out)) > 0)
    texts = stored(urls.select(F.explode(F.array("host", "path")).alias("part"), (taught & (F.col("ruled") == "allow")).alias("good"), (taught & (F.col("ruled") == "block")).alias("bad"))
                   .where("part != ''").groupBy("part").agg(F.count_if("good").alias("good"), F.count_if("bad").alias("bad")), "texts")
    ratios = stored(gram_scores(windows(texts).groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))), "ratios")
    sums = stored(windows(texts.select("part")).join(ratios, "gram").groupBy("part").agg(F.sum("ratio").alias("sum")), "sums")
    rows = urls
    for part in ("host", "path"):
        rows = rows.join(sums.select(F.col("part").alias(part), F.col("sum").alias(f"{part}_sum")), part, "left")
    total, size = F.coalesce("host_sum", F.lit(0.0)) + F.coalesce("path_sum", F.lit(0.0)), F.length("host") + F.length("path")
    rows = rows.withColumn("score", F.when(size > 0, total / size).otherwise(0.0))
    cut = best_cut(rows.where(F.col("ruled").isNotNull() & ~taught).select("score", (F.col("ruled") == "allow").alias("accepted")))
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("score") >= cut, "allow").otherwise("block")).alias("verdict"), "score")
