"""Data-quality checks over the raw feeds: duplicate ids and keys, orphans,
referential integrity, contract date anomalies, category spellings and repeated
churn days.

Every check aggregates before it joins: child keys are counted per key (partial
aggregation in each task) before they meet the parent keys, so a key that holds
a third of all child rows costs one row per task at the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import iso_date

MONEY = "decimal(38,2)"

# Id column checked for repeats in each raw table.
ID_COLUMNS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "churn_events": "churn_event_id",
    "support_tickets": "ticket_id",
}

# Parent-child id relationships among the raw tables:
# (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "subscriptions", "account_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
)

# Free-typed category columns audited for spelling variants.
CATEGORY_COLUMNS = (
    ("accounts", "plan_tier"), ("accounts", "industry"), ("accounts", "country"),
    ("accounts", "referral_source"), ("subscriptions", "plan_tier"),
    ("subscriptions", "billing_frequency"), ("feature_usage", "feature_name"),
    ("churn_events", "reason_code"), ("support_tickets", "priority"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` in two or more rows, with the number of
    rows and of distinct full rows among them (NULLs compare equal)."""
    per_row = (df.where(F.col(column).isNotNull())
               .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy(column)
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), F.col(column).alias("id_value"),
                    "occurrences", "distinct_rows"))


def duplicate_id_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Id values that occur more than once, per raw table (exact text)."""
    return _union([duplicate_values(tables[t], t, c) for t, c in ID_COLUMNS.items()])


def duplicate_usage_keys(usage: DataFrame) -> DataFrame:
    """(usage_id, subscription_id) pairs in two or more usage rows, NULL equal to NULL.

    ``versions`` counts distinct load times: more occurrences than versions
    means repeated deliveries, more than one version means re-sent corrections.
    """
    return (usage.groupBy("usage_id", "subscription_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("loaded_at").alias("versions"))
            .where(F.col("occurrences") >= 2))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value (exact text)."""
    keys = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_k"), "left_anti"))


def orphan_churn_accounts(churn: DataFrame, subs: DataFrame) -> DataFrame:
    """Churn rows whose account has no subscription, repeats kept."""
    return (orphan_rows(churn, "account_id", subs, "account_id")
            .select("churn_event_id", "account_id", "churn_date", "refund_amount_usd"))


def relationship_counts(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: child rows, NULL-key rows, orphan rows and orphan key values."""
    per_key = child.groupBy(F.col(column).alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    keys = (parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
            .withColumn("_hit", F.lit(True)))
    j = per_key.join(keys, F.col("_c") == F.col("_k"), "left")
    orphan = F.col("_c").isNotNull() & F.col("_hit").isNull()
    return j.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                 F.coalesce(F.sum(F.when(F.col("_c").isNull(), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("null_rows"),
                 F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint")
                 .alias("orphan_rows"),
                 F.count(F.when(orphan, 1)).alias("orphan_values"))


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts for every parent-child id relationship among the raw tables."""
    parts = []
    for ct, cc, pt, pc in RELATIONSHIPS:
        parts.append(relationship_counts(tables[ct], cc, tables[pt], pc).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
            F.lit(pt).alias("parent_table"), F.lit(pc).alias("parent_column"),
            "child_rows", "null_rows", "orphan_rows", "orphan_values"))
    return _union(parts)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def contract_date_anomalies(subs_raw: DataFrame) -> DataFrame:
    """Subscriptions whose contract dates are missing, unparseable or reversed.

    One row per subscription and anomaly: missing_start, bad_start, bad_end,
    end_before_start. Raw texts are returned unchanged.
    """
    s, e = F.col("start_date"), F.col("end_date")
    sd, ed = iso_date(s), iso_date(e)
    checks = [
        ("missing_start", _blank(s)),
        ("bad_start", ~_blank(s) & sd.isNull()),
        ("bad_end", ~_blank(e) & ed.isNull()),
        ("end_before_start", sd.isNotNull() & ed.isNotNull() & (ed < sd)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (subs_raw.select("subscription_id", F.col("start_date").alias("start_text"),
                            F.col("end_date").alias("end_text"),
                            F.explode(F.array_compact(flags)).alias("anomaly"))
            .select("subscription_id", "anomaly", "start_text", "end_text"))


# What Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def category_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw category values that differ from their canonical spelling.

    Values equal after trimming and lower-casing form a group; the canonical
    spelling is the group's most used raw value (ties: smallest in code-point
    order). A raw value is listed when it has outer white space or its letter
    case differs from the canonical spelling.
    """
    def trimmed(c: str) -> Column:
        return F.trim(F.col(c), F.lit(WHITE_SPACE))

    counts = _union([
        tables[t].where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_value", "rows")
        for t, c in CATEGORY_COLUMNS])
    w = (Window.partitionBy("table_name", "column_name", F.lower(trimmed("raw_value")))
         .orderBy(F.col("rows").desc(), F.col("raw_value").asc()))
    return (counts.withColumn("canonical", F.first("raw_value").over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .where((trimmed("raw_value") != trimmed("canonical"))
                   | (F.col("raw_value") != trimmed("raw_value")))
            .select("table_name", "column_name", "raw_value", "canonical", "rows"))


def churn_day_repeats(churn_staged: DataFrame) -> DataFrame:
    """Accounts with two or more churn rows on one day (rows that multiply the
    daily audit), with distinct ids and summed refunds."""
    return (churn_staged.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull())
            .groupBy("account_id", "churn_date")
            .agg(F.count(F.lit(1)).alias("churn_rows"),
                 F.countDistinct("churn_event_id").alias("distinct_ids"),
                 F.coalesce(F.sum("refund_amount_usd"), F.lit(0)).cast(MONEY).alias("refund_total"))
            .where(F.col("churn_rows") >= 2))
