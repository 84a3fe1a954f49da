"""Keyed tables that grow by their changed rows.

A table lives under ``<root>/<name>/``. Each change is one Parquet folder that holds new and changed rows,
whole rows with one per key; a marker written after it makes it part of the table. A reader takes the rows
of the last full version whose keys no later change holds, and of each changed key the latest row.

Writing a change costs as much as the change. Once the changes since the last full version outweigh it, the
table is written whole again, so both reading and rewriting stay within a constant factor of the data.
Markers are never altered: a change stopped part-way has none and is never read, and a change named like an
earlier one is not applied again. Folders of older versions stay for readers still using them. Run one
writer of a table at a time; a second one fails to create its marker.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.publish import folder_bytes, list_names, read_marker, write_marker


def change_log(spark: SparkSession, root: str, name: str) -> list[dict]:
    """The table's changes in order: ``version``, ``data``, ``bytes``, and ``whole`` for full versions."""
    folder = f"{root}/{name}/_changes"
    return [json.loads(read_marker(spark, f"{folder}/{m}")) for m in list_names(spark, folder)]


def _write(spark: SparkSession, root: str, name: str, rows: DataFrame, number: int, version: str, whole: bool) -> dict:
    data = f"{root}/{name}/data/{uuid.uuid4().hex}"
    rows.withColumn("_change", F.lit(number).cast("long")).write.parquet(data)
    entry = {"version": version, "data": data, "bytes": folder_bytes(spark, data), "whole": whole}
    write_marker(spark, f"{root}/{name}/_changes/{number:012d}", json.dumps(entry))
    return entry


def append_changes(spark: SparkSession, root: str, name: str, key: list[str], rows: DataFrame, version: str) -> None:
    """Add or replace rows by ``key``. A ``version`` that the table already has changes nothing."""
    log = change_log(spark, root, name)
    if any(e["version"] == version for e in log):
        return
    log.append(_write(spark, root, name, rows, len(log), version, whole=not log))
    last = max(i for i, e in enumerate(log) if e["whole"])
    if sum(e["bytes"] for e in log[last + 1:]) > log[last]["bytes"]:
        _write(spark, root, name, read_current(spark, root, name, key), len(log), f"{version} whole", whole=True)


def read_current(spark: SparkSession, root: str, name: str, key: list[str]) -> DataFrame | None:
    """The table's current rows, or None before its first change."""
    log = change_log(spark, root, name)
    if not log:
        return None
    last = max(i for i, e in enumerate(log) if e["whole"])
    base = spark.read.parquet(log[last]["data"]).drop("_change")
    if last == len(log) - 1:
        return base
    newest_first = Window.partitionBy(*key).orderBy(F.desc("_change"))
    changed = (spark.read.schema(base.schema.add("_change", "long")).parquet(*[e["data"] for e in log[last + 1:]])
               .withColumn("_age", F.row_number().over(newest_first)).where("_age = 1").drop("_age", "_change"))
    replaced = changed.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key]
    return base.join(replaced, same, "left_anti").unionByName(changed)


def append_rows(spark: SparkSession, root: str, name: str, rows: DataFrame, version: str) -> None:
    """Add rows to a table that keeps every row as it was written, so it is never written whole again.

    A ``version`` that the table already has changes nothing.
    """
    log = change_log(spark, root, name)
    if all(e["version"] != version for e in log):
        _write(spark, root, name, rows, len(log), version, whole=False)


def read_rows(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All rows of such a table, each with the number of its ``_change``, or None before the first change."""
    log = change_log(spark, root, name)
    return spark.read.parquet(*[e["data"] for e in log]) if log else None
