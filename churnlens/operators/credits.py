"""Warehouse compute credits from the query history.

A query's credits are its elapsed hours times the warehouse's hourly rate; a
query still running (NULL elapsed time) counts as a query with no credits. A
query belongs to the date of its start time.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.money import elapsed_hours, query_credits
from churnlens.functions.ranking import top_k_per_group


def credit_usage_daily(log: DataFrame) -> DataFrame:
    """Per date: queries, credits, elapsed hours and distinct users."""
    return (log.groupBy(F.to_date("start_ts").alias("query_date"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.sum(query_credits()).alias("credits"),
                 F.sum(elapsed_hours()).alias("elapsed_hours"),
                 F.countDistinct("user_name").alias("users")))


def credit_top_users(log: DataFrame, k: int = 3) -> DataFrame:
    """Per date: the k users with the most credits (ties: smaller name), their
    share of the day's credits and their query count."""
    per_user = (log.groupBy(F.to_date("start_ts").alias("query_date"), "user_name")
                .agg(F.sum(query_credits()).alias("credits"),
                     F.count(F.lit(1)).alias("queries")))
    day = per_user.groupBy("query_date").agg(F.sum("credits").alias("_day"))
    top = top_k_per_group(per_user, ["query_date"],
                          [F.col("credits").desc(), F.col("user_name").asc_nulls_first()], k,
                          key_col="user_name")
    return (top.join(day, "query_date")
            .select("query_date", F.col("rank").cast("int").alias("rank"), "user_name", "credits",
                    F.when(F.col("_day") != 0, F.col("credits") / F.col("_day")).alias("share"),
                    "queries"))


def credit_by_query_type(log: DataFrame) -> DataFrame:
    """Per start month, query type and warehouse: queries, credits and the exact
    median elapsed time of finished queries."""
    return (log.groupBy(F.trunc(F.to_date("start_ts"), "month").alias("query_month"),
                        "query_type", "warehouse_name")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.sum(query_credits()).alias("credits"),
                 F.median("elapsed_ms").cast("double").alias("median_elapsed_ms")))


def credit_usage_hourly(log: DataFrame) -> DataFrame:
    """Per hour window and warehouse: queries, credits and still-running queries."""
    return (log.groupBy(F.window("start_ts", "1 hour").alias("w"), "warehouse_name")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.sum(query_credits()).alias("credits"),
                 F.count(F.when(F.col("elapsed_ms").isNull(), 1)).alias("running"))
            .select(F.col("w.start").alias("window_start"), "warehouse_name", "queries", "credits",
                    "running"))


def statement_pattern(text="query_text") -> Column:
    """A statement without what changes from run to run: comments, literals, list lengths, spacing and case.

    Quantifiers are possessive where a group repeats, so a list of any length takes no stack.
    """
    out = F.col(text) if isinstance(text, str) else text
    for pattern, put in (
            (r"(?s)/\*.*?\*/", " "),
            (r"--[^\r\n]*", " "),
            (r"'[^']*'", "?"),
            (r"(?<![A-Za-z0-9_])[0-9]++(?![A-Za-z0-9_])", "?"),
            (r"\?(?:\s*+,\s*+\?)++", "?"),
            (r"\s+", " ")):
        out = F.regexp_replace(out, pattern, put)
    return F.translate(F.trim(out), ascii_uppercase, ascii_lowercase)


def credit_by_query_pattern(log: DataFrame) -> DataFrame:
    """Per recurring statement: queries, distinct users and credits, to find the jobs that cost the most."""
    return (log.groupBy(statement_pattern().alias("pattern"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.countDistinct("user_name").alias("users"),
                 F.sum(query_credits()).alias("credits")))
