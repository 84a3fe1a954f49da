"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", key_col: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties).

    Stage one ranks inside (group, hash bucket of ``key_col``) and keeps each
    bucket's first k rows; stage two ranks those candidates per group. The
    global first k of a group are always among its buckets' first k, so the
    result is exact, while no task ever sorts more than a bucket of a group.
    """
    if key_col is not None and buckets > 1:
        bucket = F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets))
        w1 = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
