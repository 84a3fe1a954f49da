"""Near-duplicate embeddings by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import lattice
from churnlens.llm.common import component_ids, paired_cells, smallest_reachable, whole_groups

TABLES = 6
SCALE = 1.2
CELL_ROWS = 1024


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length 1 in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def lattice_cells(x: np.ndarray, tables: int, scale: float) -> np.ndarray:
    """Hashes of the cells of each unit vector: in every table its own lattice cell and two beside it."""
    out = []
    for t in range(tables):
        rng = np.random.default_rng([t, x.shape[1]])
        y = x @ rng.normal(size=(x.shape[1], 8)) / scale + rng.uniform(0, 4, 8)
        own = lattice.nearest(y)
        odd = rng.integers(1 << 62, size=8) * 2 + 1
        for point in (own, *lattice.neighbours(y, own)):
            out.append(((2 * point).astype(np.int64) * odd).sum(1) + t)
    return np.stack(out, 1)


def _cells(tables: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = np.diff(b["vector"].offsets.to_numpy())
            for n in np.unique(lengths):
                part = b.filter(pa.array(lengths == n))
                cells = lattice_cells(unit_rows(part["vector"]), tables, scale)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array(np.full(len(cells), n, np.int32)), pa.array(list(cells), pa.list_(pa.int64()))],
                    ["node", "length", "cells"])
    return run


def _near(t: pa.Table, least: float) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each group of the table with the matrix of its members' links."""
    keys = t["group"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    for s, e in zip(starts, np.r_[starts[1:], len(keys)]):
        part = t.slice(s, e - s)
        x, side = unit_rows(part["vector"]), part["side"].to_numpy()
        near = x @ x.T >= least
        if side.min() != side.max():
            near &= side[:, None] != side
        np.fill_diagonal(near, False)
        yield part, near


def _links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches):
            a, b = [], []
            for part, near in _near(t, least):
                if near.any():
                    root = smallest_reachable(len(near), *np.nonzero(near))
                    joined = np.flatnonzero(root != np.arange(len(root)))
                    node = part["node"].to_numpy()
                    a.append(node[joined])
                    b.append(node[root[joined]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
    return run


def _counts(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches):
            sums = [(part["node"].to_numpy(), near @ part["copies"].to_numpy()) for part, near in _near(t, least)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*sums)], ["node", "links"])
    return run


def near_duplicates(vectors: DataFrame, least: float = 0.95, tables: int = TABLES, scale: float = SCALE) -> DataFrame:
    """Links vectors of cosine ``least`` or more and groups what the links connect.

    Returns per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (it is its own component's name).

    Equal vectors are one class. Each class is projected to 8 dimensions at random, once per table, and put in
    the nearest E8 lattice cell and in two beside it; vectors that share a cell are compared by their cosine in
    double precision. At cosine 0.95 a table finds three pairs in five, so six tables miss fewer than 1 in 200,
    and almost none above 0.97. The links of each component are then counted between all its members. A finer
    ``scale`` with more ``tables`` suits larger collections. Cells and components of any size are compared in
    blocks; their pairs are never written out.

    Vectors that are null, empty or zero or hold null, NaN or infinite numbers link with nothing, nor do vectors
    of different length. Rows that repeat a ``vec_id`` count as separate vectors. Other columns are ignored.
    """
    v = F.col("embedding").cast("array<double>")
    fine = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", v.alias("vector"), F.coalesce(fine, F.lit(False)).alias("fine")).withColumn(
        "node", F.when(F.col("fine"), F.xxhash64("vector")))
    classes = rows.where("fine").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")).checkpoint()
    cells = (classes.select("node", "vector").mapInArrow(_cells(tables, scale), "node long, length int, cells array<long>")
             .select("node", "length", F.explode(F.array_distinct("cells")).alias("cell")))
    shared = cells.join(cells.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1").drop("_m"), ["length", "cell"])
    links = (paired_cells(shared.join(classes.select("node", "vector"), "node"), ["length", "cell"], "node", CELL_ROWS)
             .mapInArrow(_links(least), "a long, b long"))
    named = component_ids(classes, links).checkpoint()
    counts = (paired_cells(named, ["component_id"], "node", CELL_ROWS).select("group", "side", "node", "copies", "vector")
              .mapInArrow(_counts(least), "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    known = named.join(counts, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    out = rows.select("vec_id", "node").join(known, "node", "left")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
