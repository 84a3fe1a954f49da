import math
import re
from collections import Counter

from pyspark.sql import functions as F

from churnlens.llm import url_filter

PAGES = "page_id long, url string, html string, score string, rule string"


def frame(spark, urls):
    return spark.createDataFrame([(k, u, None, "odd", "odd") for k, u in enumerate(urls)], PAGES)


def plain_parts(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")


def plain_rule(host, path):
    fits = [(len(rule), verdict, rule) for verdict, rule in url_filter.RULES for h, _, p in [rule.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return max(fits)[1:] if fits else (None, None)


def test_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x=/de/", "https://example.net/EN/", "http://net/", "http://net", "http://internet/", "x://b.org/fr/#a", "x://b.org/fr", None, "",
            "no scheme", "a://b://c/d", "http://example.com/de/?", "http://\u0130.ORG/fr/\u00e4", "http://?q", "http://a.example.com/de/x\ny", "http://my-example.com/de/"]
    got = url_filter.judge(frame(spark, urls)).orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in got] == [plain_parts(u) for u in urls]
    for r in got:
        verdict, rule = plain_rule(r["host"], r["path"])
        assert r["rule"] == rule and r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")


def plain_ratios(good, bad):
    """The same two models from counters, for all grams of any text."""
    models = []
    for texts in (good, bad):
        counts = Counter()
        for t in texts:
            padded = url_filter.START * 4 + t
            counts.update(padded[i + 5 - k:i + 5] for i in range(len(t)) for k in range(1, 6))
        models.append(counts)

    def p(counts, gram):
        if not gram:
            return url_filter.UNSEEN
        after = [n for g, n in counts.items() if len(g) == len(gram) and g[:-1] == gram[:-1]]
        return (counts[gram] + len(after) * p(counts, gram[1:])) / (sum(after) + len(after)) if after else p(counts, gram[1:])

    return lambda gram: math.log(p(models[0], gram)) - math.log(p(models[1], gram))


def test_gram_scores_equal_plain_models(spark):
    good, bad = ["abcab", "abd", "news"], ["abca", "xxabx", "xx"]
    texts = spark.createDataFrame([(t, int(t in good), int(t in bad)) for t in [*good, *bad, "unseen xab", "\u00e9"]], "part string, good long, bad long")
    grams = url_filter.windows(texts).groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    ratio = plain_ratios(good, bad)
    got = url_filter.gram_scores(grams).collect()
    assert len(got) == grams.count() > 15
    for r in got:
        assert math.isclose(r["ratio"], ratio(r["gram"]), abs_tol=1e-9)


def test_learns_from_the_rules(spark):
    """Made-up hosts: shops stand under a blocked domain and libraries under an allowed one; others of both kinds follow suit."""
    known = [f"http://{w}{k}.{d}" for k in range(60) for w, d in (("shop-sale", "net/buy/1"), ("library", "org/fr/2"))]
    new = [f"http://{w}{k}.com/" for k in range(60, 90) for w in ("shop-sale", "library")]
    got = {r["url"]: r["verdict"] for r in url_filter.judge(frame(spark, known + new)).join(frame(spark, known + new).select("page_id", "url"), "page_id").collect()}
    assert all(got[u] == ("allow" if "library" in u else "block") for u in known + new)


def test_without_pages_or_lessons(spark):
    assert url_filter.judge(frame(spark, [])).count() == 0
    assert {r["verdict"] for r in url_filter.judge(frame(spark, ["http://a.com/", None])).collect()} == {"allow"}
