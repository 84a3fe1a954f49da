"""Tables kept up to date: merged usage batches, republished versions and the refresh's run id."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators import checks
from churnlens.operators.audit import daily_usage_audit
from churnlens.plans.refresh import run_fingerprint
from churnlens.sources.changes import append_changes, change_log, read_current
from churnlens.sources.publish import publish, read_published


def usage(spark, rows):
    return spark.createDataFrame(rows, "usage_id string, usage_count long, loaded_at timestamp_ntz").select(
        "usage_id", F.lit("S-1").alias("subscription_id"), F.lit("2024-01-01").alias("usage_date"),
        F.lit("export").alias("feature_name"), "usage_count", F.lit(1).cast("long").alias("usage_duration_secs"),
        F.lit(0).cast("long").alias("error_count"), F.lit(False).alias("is_beta_feature"), "loaded_at")


def test_a_small_change_writes_little_and_the_latest_row_wins(spark, tmp_path):
    root, key = str(tmp_path), ["k"]

    def change(version, rows):
        append_changes(spark, root, "t", key, spark.createDataFrame(rows, "k int, v string"), version)

    change("a", [(k, "old") for k in range(50_000)] + [(None, "old")])
    change("b", [(7, "new"), (None, "new")])
    change("c", [(7, "newest"), (-1, "added")])
    change("b", [(7, "replayed")])
    log = change_log(spark, root, "t")
    assert [e["version"] for e in log] == ["a", "b", "c"] and log[1]["bytes"] < log[0]["bytes"] / 10
    assert {r.k: r.v for r in read_current(spark, root, "t", key).where("v <> 'old'").collect()} == {
        7: "newest", None: "new", -1: "added"}
    change("d", [(k, "last") for k in range(60_000)])
    assert change_log(spark, root, "t")[-1]["whole"]
    assert read_current(spark, root, "t", key).groupBy("v").count().count() == 3


def test_republished_version_is_current(spark, tmp_path):
    for version, value in (("a", 1), ("b", 2), ("a", 1)):
        publish(spark.createDataFrame([(value,)], "x int"), str(tmp_path), "t", version=version)
        assert read_published(spark, str(tmp_path), "t").first().x == value


def test_another_reporting_date_is_another_run(spark, data_dir):
    ids = {run_fingerprint(spark, f"{data_dir}/sf0.001", dt.date(2024, 6, day)) for day in (29, 30, 30)}
    assert len(ids) == 2


def test_bad_label_on_an_old_day_fails(spark):
    daily = spark.createDataFrame([("Correct",), ("Mislabelled",), (None,)], "usage_status string")
    row = checks.in_one_pass(daily, "daily_usage_audit", accepted={"usage_status": checks.USAGE_STATUSES}).first()
    assert row.failures == 1
