"""Publishing result tables whole, so readers see the old or the new version.

A published table lives under ``<root>/<name>/``:

* ``data/<version>/<attempt>/`` holds one complete Parquet write of the table;
* ``_versions/<seq>-<version>`` is a small marker, written after the data is
  complete, that names the attempt folder. The marker with the greatest name is
  the current version. An attempt stopped part-way leaves a folder that no
  marker names; it is never read and never overwritten.

Each marker is a new file, written once and never changed, so switching
versions is a single atomic file creation on any Hadoop-compatible store;
readers that follow :func:`read_published` never see a half-written table. A
version id may be given (for example a run id): publishing the same id again
returns the existing version without rewriting it, which makes reruns after a
stop idempotent. Older versions are kept for readers still using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    fs, p = _jvm_path(spark, folder)
    return int(fs.getContentSummary(p).getLength())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fails if it already exists (never overwrites)."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    markers = list_names(spark, f"{root}/{name}/_versions")
    return markers[-1].split("-", 1)[1] if markers else None


def published_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    return [m.split("-", 1)[1] for m in list_names(spark, f"{root}/{name}/_versions")]


def _marker_of(spark: SparkSession, root: str, name: str, version: str) -> str | None:
    for m in list_names(spark, f"{root}/{name}/_versions"):
        if m.split("-", 1)[1] == version:
            return f"{root}/{name}/_versions/{m}"
    return None


def published_path(spark: SparkSession, root: str, name: str, version: str | None = None) -> str:
    """Folder holding the data of a published version (default: the current one)."""
    version = version or current_version(spark, root, name)
    marker = _marker_of(spark, root, name, version) if version else None
    if marker is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return read_marker(spark, marker)


def read_published(spark: SparkSession, root: str, name: str,
                   version: str | None = None) -> DataFrame:
    return spark.read.parquet(published_path(spark, root, name, version))


def publish(df: DataFrame, root: str, name: str, version: str | None = None,
            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new complete version of table ``name`` and make it current.

    Returns the published table read back from storage, which also cuts the
    lineage of whatever plan produced it.
    """
    spark = df.sparkSession
    if version is None:
        version = f"{int(time.time() * 1000):015d}{uuid.uuid4().hex[:8]}"
    if "-" in version or "/" in version:
        raise ValueError("version ids may not contain '-' or '/'")
    if version in published_versions(spark, root, name):
        data = published_path(spark, root, name, version)
        if published_path(spark, root, name) != data:  # an earlier version becomes current again
            write_marker(spark, f"{root}/{name}/_versions/{int(time.time() * 1000):015d}-{version}", data)
        return spark.read.parquet(data)
    data = f"{root}/{name}/data/{version}/{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(data)
    seq = f"{int(time.time() * 1000):015d}"
    write_marker(spark, f"{root}/{name}/_versions/{seq}-{version}", data)
    return spark.read.parquet(data)
