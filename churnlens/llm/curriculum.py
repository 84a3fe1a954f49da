"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import running_total

Knots = Sequence[tuple[float, float]]

# Per weight class in turn: weight, and how densely the source is read from the start (0) to the end (1) of
# training. Light sources come early, heavy ones late.
CLASSES: Sequence[tuple[int, Knots]] = (
    (1, ((0.0, 1.5), (1.0, 0.5))),
    (2, ((0.0, 1.0), (1.0, 1.0))),
    (3, ((0.0, 0.5), (1.0, 1.5))),
)
MOST_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def time_of(share: Column, knots: Knots) -> Column:
    """The time by which a source has given ``share`` (0 to 1) of its words.

    The schedule runs straight between its knots ``(time, density)``. Its integral up to a time is the share
    given by then; this is the inverse.
    """
    steps = [(t0, w0, (w1 - w0) / (t1 - t0), (t1 - t0) * (w0 + w1) / 2) for (t0, w0), (t1, w1) in zip(knots, knots[1:])]
    total, done, out = sum(s[3] for s in steps), 0.0, None
    for t0, w0, slope, area in steps:
        rest = F.greatest(share * total - done, F.lit(0.0))
        # The root of w0*x + slope*x*x/2 = rest in the form that also holds for a slope of 0.
        below = w0 + F.sqrt(F.greatest(w0 * w0 + 2 * slope * rest, F.lit(0.0)))
        time = t0 + F.when(below > 0, 2 * rest / below).otherwise(0.0)
        done += area
        if out is None:
            out = F.when(share * total < done, time)
        elif area:
            out = out.when(share * total < done, time)
    return out.otherwise(F.lit(float(knots[-1][0])))


def targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Words to take from each source: shares of all words by weight, at most three times what the source has.

    ``sizes`` has one row per source: ``source, source_size``. Sources in code-point order, null last, take the
    ``weights`` in turn. What a source can't give is shared among the others by weight until no target is above
    its limit: sources are sorted by limit per weight, and the first whose limit isn't reached by the level left
    for it and all after it sets the level for them.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    named = (sizes.withColumn("source_no", F.row_number().over(every)).withColumn("weight", weight)
             .withColumn("_limit", F.col("source_size") * MOST_REPEATS))
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), "source_no")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = named.withColumn("_level", level).withColumn(
        "_level", F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level")))
    # Levels only fall once the limits rise above them, so the first that holds is the largest.
    return levels.withColumn("_level", F.max("_level").over(whole)).withColumn(
        "target", F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("weight"))).drop("_limit", "_level")


def plan_mix(docs: DataFrame, classes: Sequence[tuple[int, Knots]] = CLASSES) -> DataFrame:
    """Decides for every document how often, and when, training reads it.

    Adds to the documents ``size`` (words), ``source_size``, ``target`` (words to take from its source),
    ``positions`` (a time from 0 to 1 for each reading, at most three) and ``taken`` (``size`` for each reading);
    these replace columns of the same names. Each source is read in a fixed shuffled order, again from the start
    when it ends, until its target is met; the document at which it ends is read if that comes nearer. The time
    of a reading is where the schedule's integral reaches the words read before it.

    A null or empty text has no words and is read as its neighbours are. A null source is a source of its own.
    Repeated rows are separate documents. An empty table gives an empty result.
    """
    rows = docs.withColumns({"size": word_count(), "_key": F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")),
                             "_id": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
    # One row per source.
    sources = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), [w for w, _ in classes])
    sources = sources.withColumnRenamed("source", "_source").checkpoint()
    known = rows.drop("source_size", "target", "source_no", "weight").join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    timed = running_total(known, "source_no", ["_id", "_key"], F.col("size"), "_before")
    kind, readings = F.pmod(F.col("source_no") - 1, F.lit(len(classes))), []
    for again in range(MOST_REPEATS):
        start = again * F.col("source_size") + F.col("_before")
        share = F.when(F.col("target") > 0, start / F.col("target")).otherwise(0.0)
        time = F.coalesce(*(F.when(kind == k, time_of(share, knots)) for k, (_, knots) in enumerate(classes)))
        readings.append(F.when(start + F.col("size") / 2 < F.col("target"), time))
    return (timed.withColumn("positions", F.filter(F.array(*readings), lambda x: x.isNotNull()))
            .withColumn("taken", F.col("size") * F.size("positions")).drop("_before", "_key", "_id", "source_no", "weight"))


def mix(docs: DataFrame, classes: Sequence[tuple[int, Knots]] = CLASSES) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` takes it, sorted by time, with all columns as given."""
    kept = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))  # apart from the plan's own columns
    return plan_mix(kept, classes).select("_row", F.explode("positions").alias("_time")).sort("_time").select("_row.*")
