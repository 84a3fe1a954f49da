"""Who uses the product, and when: active accounts by any mix of traits, rolling counts, last use before a ticket.

Inputs are staged frames (dates already DATE). A usage row is use whatever its count. Repeated and re-sent rows
change nothing, since usage is first reduced to one row per user and day or month, in every task before it is
exchanged. What is left of one account or subscription then has at most as many rows as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category, norm_category_or

WINDOW_DAYS = 28
TRAITS = ("plan_tier", "country", "industry")
# A sketch of 2**14 hashes counts exactly up to there, and beyond within 5 % in all but one of 10**9 cases.
SKETCH_BITS = 14


def account_usage(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Dated usage rows with the account of their subscription; without a known account there is no row."""
    owners = subs.where("subscription_id is not null and account_id is not null").select("subscription_id", "account_id")
    return usage.where(F.col("usage_date").isNotNull()).join(owners, "subscription_id")


def last_features_before_ticket(tickets: DataFrame, usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Per ticket the account's latest day of use up to the ticket's date, and the features used on it.

    The days of use and the dates of tickets are laid out in one order per account, and each ticket date takes the
    last day of use before it. An account has one row per day there, however many tickets or usage rows it has.
    """
    dated = tickets.select("ticket_id", "account_id", F.col("submitted_at").cast("date").alias("ticket_date"))
    features = F.sort_array(F.collect_set(norm_category("feature_name"))).alias("features")
    days = usage.select("subscription_id", "usage_date", "feature_name").distinct()
    used = (account_usage(days, subs).groupBy("account_id", F.col("usage_date").alias("day")).agg(features)
            .select("account_id", "day", F.struct(F.col("day").alias("last_use_date"), "features").alias("use")))
    asked = dated.where("account_id is not null and ticket_date is not null").select("account_id", F.col("ticket_date").alias("day")).distinct()
    so_far = Window.partitionBy("account_id").orderBy("day", F.col("use").isNull())
    found = (used.unionByName(asked, allowMissingColumns=True).withColumn("last", F.last("use", ignorenulls=True).over(so_far))
             .where("use is null").select("account_id", F.col("day").alias("ticket_date"), "last.*"))
    return dated.join(found, ["account_id", "ticket_date"], "left").select(
        "ticket_id", "account_id", "ticket_date", "last_use_date", F.coalesce("features", F.array().cast("array<string>")).alias("features"))


def _changes(days: DataFrame, key: str, out: str) -> DataFrame:
    """Per day by how much the number of active users changes.

    A day of use makes its user active until the next one, but for at most ``WINDOW_DAYS`` days. So a user who is
    active all along adds and takes away one on the same day, and nobody is ever counted twice.
    """
    following = F.lead("usage_date").over(Window.partitionBy(key).orderBy("usage_date"))
    ends = F.least(following, F.date_add("usage_date", WINDOW_DAYS))
    moves = F.array(F.struct(F.col("usage_date").alias("day"), F.lit(1).alias("n")), F.struct(ends.alias("day"), F.lit(-1).alias("n")))
    return days.select(moves.alias("moves")).select(F.inline("moves")).groupBy("day").agg(F.sum("n").alias(out))


def active_customers(usage: DataFrame, subs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day how many subscriptions and accounts used the product on it or in the 27 days before, exactly."""
    used = usage.where("subscription_id is not null and usage_date is not null").select("subscription_id", "usage_date").distinct()
    accounts = account_usage(used, subs).select("account_id", "usage_date").distinct()
    changes = (_changes(used, "subscription_id", "subs").unionByName(_changes(accounts, "account_id", "accts"), allowMissingColumns=True)
               .unionByName(calendar.select(F.col("cl_date").alias("day"), F.lit(True).alias("shown")).distinct(), allowMissingColumns=True)
               .groupBy("day").agg(F.sum("subs").alias("subs"), F.sum("accts").alias("accts"), F.max("shown").alias("shown")))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day

    def total(change: str):
        return F.coalesce(F.sum(change).over(until), F.lit(0)).cast("bigint")

    return changes.select(F.col("day").alias("cl_date"), total("subs").alias("active_subscriptions"), total("accts").alias("active_accounts"), "shown").where("shown").drop("shown")


def active_accounts_cube(usage: DataFrame, subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active accounts, and those active the month before too, for any mix of month, plan tier, country and industry.

    ``*`` stands for all values of a trait and a null month for all months. Each cell holds a theta sketch of its
    accounts. Sketches merge from task to task and cut with the month before, so no cell ever holds its accounts.
    """
    month = F.trunc("usage_date", "month").alias("usage_month")
    active = account_usage(usage.select("subscription_id", F.trunc("usage_date", "month").alias("usage_date")).distinct(), subs).select("account_id", month).distinct()
    traits = accounts.where("account_id is not null").dropDuplicates(["account_id"]).select("account_id", *TRAITS)
    cells = (active.join(traits, "account_id", "left").select("account_id", "usage_month", *(norm_category_or(t).alias(t) for t in TRAITS))
             .cube("usage_month", *TRAITS).agg(F.theta_sketch_agg("account_id", SKETCH_BITS).alias("sketch"))
             .select("usage_month", *(F.coalesce(t, F.lit("*")).alias(t) for t in TRAITS), "sketch"))
    before = Window.partitionBy(*TRAITS).orderBy("usage_month")
    adjacent = F.lag("usage_month").over(before) == F.add_months("usage_month", -1)
    kept = F.when(adjacent, F.theta_sketch_estimate(F.theta_intersection("sketch", F.lag("sketch").over(before)))).otherwise(0)
    return cells.where("sketch is not null").select(
        "usage_month", *TRAITS, F.theta_sketch_estimate("sketch").alias("active_accounts"), F.when(F.col("usage_month").isNotNull(), kept).cast("bigint").alias("kept_accounts"))
