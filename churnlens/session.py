"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import logging
import re
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Session settings the library's plans are designed for. AQE re-plans joins at
# runtime: it turns a shuffled join into a broadcast one only when the measured
# side is small, and splits skewed partitions of hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g",
                  app_name: str = "churnlens") -> SparkSession:
    """A ``local[cores]`` session for development, tests and timing runs."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", memory))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, ``spark.checkpoint.dir``.

    Jobs write intermediate tables, published tables and stream checkpoints
    below it. When the session names none (a local development session), a fresh
    folder is created and registered as the checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not d:
        d = tempfile.mkdtemp(prefix="churnlens-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", d)
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), *parts])
