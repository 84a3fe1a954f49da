"""Declared schemas of the raw feeds and a reader for them.

The raw feeds land as one Parquet dataset per table under a folder. Dates in the
feeds are text; money is DECIMAL(18,2); load times are TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, str] = {
    "accounts": (
        "account_id STRING, account_name STRING, industry STRING, country STRING, "
        "signup_date STRING, referral_source STRING, plan_tier STRING, seats INT, "
        "is_trial BOOLEAN, churn_flag BOOLEAN"
    ),
    "subscriptions": (
        "subscription_id STRING, account_id STRING, start_date STRING, end_date STRING, "
        "plan_tier STRING, seats INT, mrr_amount DECIMAL(18,2), arr_amount DECIMAL(18,2), "
        "is_trial BOOLEAN, upgrade_flag BOOLEAN, downgrade_flag BOOLEAN, churn_flag BOOLEAN, "
        "billing_frequency STRING, auto_renew_flag BOOLEAN"
    ),
    "feature_usage": (
        "usage_id STRING, subscription_id STRING, usage_date STRING, feature_name STRING, "
        "usage_count BIGINT, usage_duration_secs BIGINT, error_count BIGINT, "
        "is_beta_feature BOOLEAN, loaded_at TIMESTAMP_NTZ"
    ),
    "churn_events": (
        "churn_event_id STRING, account_id STRING, churn_date STRING, reason_code STRING, "
        "refund_amount_usd DECIMAL(18,2), preceding_upgrade_flag BOOLEAN, "
        "preceding_downgrade_flag BOOLEAN, is_reactivation BOOLEAN, feedback_text STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "support_tickets": (
        "ticket_id STRING, account_id STRING, submitted_at STRING, closed_at STRING, "
        "resolution_time_hours DOUBLE, priority STRING, first_response_time_minutes DOUBLE, "
        "satisfaction_score DOUBLE, escalation_flag BOOLEAN"
    ),
    "query_log": (
        "query_id STRING, start_ts TIMESTAMP_NTZ, user_name STRING, query_type STRING, "
        "elapsed_ms BIGINT, credits_per_hour DECIMAL(18,2), warehouse_name STRING, "
        "session_id BIGINT, query_text STRING"
    ),
    "calendar": "cl_date DATE, cl_year INT, cl_month INT, cl_day INT",
}

FEEDS = ("accounts", "subscriptions", "feature_usage", "churn_events", "support_tickets")


def raw_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_SCHEMAS[name])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full scan of one raw table under ``source_dir``.

    Reading is lazy: Catalyst prunes columns and pushes filters into the Parquet
    scan of whatever query consumes the result.
    """
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}
