"""Building blocks shared by the corpus operators: words, running totals, group cells, components."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK = re.compile(rb"[\t-\r ]")
BLOCK_BYTES = 1 << 22


def byte_blocks(text: str | bytes | None, size: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """The UTF-8 bytes of a text in blocks of about ``size`` that end before a blank, each with its offset."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else bytes(text or b"")
    at = 0
    while at < len(data):
        cut = BLANK.search(data, at + size) if len(data) - at > size else None
        end = cut.start() if cut else len(data)
        yield at, data[at:end]
        at = end


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text (runs of anything but ASCII blanks) as UTF-8, in lists of a few MB.

    A very long text never stands in memory as one list of words.
    """
    return (data.split() for _, data in byte_blocks(text))


def running_total(df: DataFrame, by: str, order: list[str], value, out: str, spread: int = 256) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same ``by`` that come before this one.

    Rows come in a fixed shuffled order: by a hash of ``order``, then by ``order``. Each group is summed in
    ``spread`` parts that are then offset by the parts before them, so a group with most of all rows is no
    single task's work. With ``value`` 1 this numbers rows from 0 without gaps. ``df`` is read twice and must
    be cheap and repeatable; ``by`` must not be null. Rows alike in ``by`` and ``order`` may swap places.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int")
    rows = df.withColumn("_part", part).withColumn("_value", F.lit(value) if isinstance(value, int) else value)
    inside = Window.partitionBy(by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(by, "_part").agg(F.sum("_value").alias("_sum"))
               .select(by, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    return (rows.withColumn("_upto", F.sum("_value").over(inside)).join(offsets, [by, "_part"])
            .withColumn(out, F.col("_offset") + F.col("_upto") - F.col("_value"))
            .drop("_part", "_value", "_upto", "_offset"))


def paired_cells(df: DataFrame, cell: list[str], member: str, limit: int) -> DataFrame:
    """Rows of each cell with two or more members, dealt so that every two members meet in a small group.

    A cell of at most ``limit`` rows is one group. A larger one is cut into chunks by a hash of ``member``, and
    each pair of chunks becomes a group, so no task holds more than about twice ``limit`` rows of a cell.
    Adds the columns ``group``, by which the result is clustered and sorted, and ``side``, the member's chunk:
    in a group with two sides, members of one side meet elsewhere.
    """
    sizes = df.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / F.lit(limit)).cast("int")
    chunk = F.pmod(F.xxhash64(member), F.col("_parts"))
    dealt = (df.join(sizes, cell).withColumn("_parts", parts).withColumn("side", chunk)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    group = F.xxhash64(*cell, F.least("side", "_other"), F.greatest("side", "_other"))
    return (dealt.withColumn("group", group).drop("_n", "_parts", "_other", *cell)
            .repartition("group").sortWithinPartitions("group"))


def whole_groups(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.Table]:
    """Regroups batches sorted by ``group`` into tables that hold only whole groups.

    A table's groups have at most ``most`` pairs of rows together, or the table is a single group.
    """
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[list[pa.Table], pa.Table]:
        keys = table["group"].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        done = len(starts) if last else len(starts) - 1
        out, first, pairs = [], 0, 0
        for k in range(done):
            n = int(ends[k] - starts[k]) ** 2
            if pairs and pairs + n > most:
                out.append(table.slice(starts[first], starts[k] - starts[first]))
                first, pairs = k, 0
            pairs += n
        if done > first:
            out.append(table.slice(starts[first], ends[done - 1] - starts[first]))
        return out, table.slice(starts[done] if done < len(starts) else len(keys))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if pc.equal(held[0]["group"][0], batch["group"][-1]).as_py():
            continue
        out, rest = cut(pa.Table.from_batches(held).combine_chunks(), False)
        yield from out
        held = rest.to_batches()
    if held:
        yield from cut(pa.Table.from_batches(held).combine_chunks(), True)[0]


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links ``a[i]``-``b[i]``: each node's smallest reachable node."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, root)`` per linked node but the roots.

    Large-star and small-star rounds: every node hands its neighbours its smallest neighbour, until each
    component is a star around its smallest node. A round moves only the links, and is checkpointed in the
    shared folder.
    """
    def star(pairs: DataFrame, down: bool) -> DataFrame:
        low = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        out = pairs.join(low, "a")
        if down:
            return out.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a > b")
        return out.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = star(star(both, False).distinct(), True).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def component_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Adds ``component_id`` to classes ``(node, first_id, ...)``: the smallest ``first_id`` reachable by links."""
    rooted = (classes.join(components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(names, "root").drop("root")
