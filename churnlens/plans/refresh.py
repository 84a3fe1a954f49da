"""The nightly refresh: stage all feeds, rebuild the intermediates, both marts
and the declared checks, and publish every table whole.

All tables of one run are published under one version id, derived from the
input files (paths, sizes and modification times), the reporting date and the code. A run that stops part-way
and is started again with the same inputs finds the tables it already
published under that id and skips them, so the two runs together publish
exactly what one uninterrupted run would have.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import audit, checks, revenue, timeline
from churnlens.operators.timeline import horizon
from churnlens.sources import staging
from churnlens.sources.publish import _jvm_path, publish
from churnlens.sources.staging import quarantine, stage
from churnlens.sources.tables import FEEDS, read_table, table_path

REFRESH_TABLES = (
    "stage_accounts", "stage_subscriptions", "stage_feature_usage", "stage_churn_events",
    "stage_support_tickets", "usage_by_month", "subscription_month_facts",
    "subscription_month_actuals", "monthly_account_revenue", "daily_usage_audit",
    "data_quality_report",
)


def input_fingerprint(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> str:
    """Hash of the listing (path, size, modification time) of the input files."""
    h = hashlib.sha256()
    for t in tables:
        fs, p = _jvm_path(spark, table_path(source_dir, t))
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            s = it.next()
            entries.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


def run_fingerprint(spark: SparkSession, source_dir: str, as_of: _dt.date) -> str:
    """Hash of all that a run's tables follow from: inputs, reporting date and the code that builds them."""
    code = "".join(map(inspect.getsource, (audit, checks, revenue, staging, timeline)))
    parts = (input_fingerprint(spark, source_dir, FEEDS + ("calendar",)), as_of.isoformat(), code)
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


def warehouse_refresh(spark: SparkSession, source_dir: str, root: str, run_id: str | None = None,
                      as_of: _dt.date = checks.AS_OF) -> DataFrame:
    """Run the refresh; one row per published table with its row count."""
    run_id = run_id or run_fingerprint(spark, source_dir, as_of)
    counts: dict[str, int] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        out = publish(df, root, name, version=run_id)
        counts[name] = out.count()
        return out

    staged = {}
    for t in FEEDS:
        raw = read_table(spark, source_dir, t)
        publish(quarantine(raw, t), root, f"stage_{t}_quarantine", version=run_id)
        staged[t] = put(f"stage_{t}", stage(raw, t))
    cal = read_table(spark, source_dir, "calendar")
    subs, use, chn = staged["subscriptions"], staged["feature_usage"], staged["churn_events"]
    hz = horizon(subs, use, cal)
    um = put("usage_by_month", revenue.usage_by_month(use))
    facts = put("subscription_month_facts", revenue.subscription_month_facts(subs, use, chn, cal, hz=hz))
    put("subscription_month_actuals", revenue.subscription_month_actuals(subs, use, chn, cal, hz=hz))
    monthly = put("monthly_account_revenue", revenue.monthly_account_revenue(subs, use, chn, cal, hz=hz))
    daily = put("daily_usage_audit", audit.daily_usage_audit(subs, use, chn, cal))
    put("data_quality_report", checks.quality_report(staged, facts, um, monthly, daily, as_of))
    return spark.createDataFrame([(n, counts[n]) for n in REFRESH_TABLES], "table_name string, rows bigint")
