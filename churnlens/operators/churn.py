"""Churn summaries: events, accounts and refunds per month and reason, and the
terms churned customers use in their feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category_or

MONEY = "decimal(38,2)"

# Pieces of feedback text between characters that are not Unicode letters.
NON_LETTERS = r"[^\p{L}]+"


def churn_reason_summary(churn: DataFrame) -> DataFrame:
    """Per churn month and normalised reason: events, accounts and refunds.

    ``churn`` is staged; exact repeated rows count once. They are told by a hash
    of the feedback, so that long texts don't travel.
    """
    return (churn.withColumn("feedback_text", F.xxhash64("feedback_text")).distinct()
            .groupBy(F.trunc("churn_date", "month").alias("churn_month"),
                     norm_category_or("reason_code").alias("reason"))
            .agg(F.countDistinct("churn_event_id").alias("events"),
                 F.countDistinct("account_id").alias("accounts"),
                 F.sum(F.coalesce("refund_amount_usd", F.lit(0))).cast(MONEY).alias("refund_usd")))


def churn_feedback_terms(churn: DataFrame, min_letters: int = 3) -> DataFrame:
    """Per normalised reason and term: events whose feedback has the term, and
    the term's total occurrences in them.

    Feedback is lower-cased and split at every character that is not a letter;
    terms are pieces of at least ``min_letters`` letters.
    """
    terms = (churn.where(F.col("feedback_text").isNotNull())
             .select("churn_event_id", "reason_code", "feedback_text").distinct()
             .select("churn_event_id", norm_category_or("reason_code").alias("reason"),
                     F.explode(F.split(F.lower("feedback_text"), NON_LETTERS)).alias("term"))
             .where(F.length("term") >= min_letters))
    per_event = terms.groupBy("reason", "term", "churn_event_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_event.groupBy("reason", "term")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("n").alias("occurrences")))
