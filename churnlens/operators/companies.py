"""Accounts that are probably the same company, judged by how much of their names is alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def likely_same_company(accounts: DataFrame) -> DataFrame:
    """Accounts with others whose names share at least 0.8 of their pieces, and the closest of these.

    Pieces are the runs of three characters in a name, and similarity is the share of common ones in all of both.
    Case and extra white space don't count; accounts without a name are left out.

    Accounts of one name are counted, not compared. Of different names only those are compared that share one of
    their rarest pieces: two names of such similarity must, if of n pieces the n - 0.8 n + 1 rarest are looked at.
    """
    clean = F.trim(F.regexp_replace(F.lower("account_name"), r"(?U)\s+", " "))
    named = accounts.select("account_id", clean.alias("name")).where("account_id is not null and name != ''").distinct()
    first = named.groupBy("name").agg(F.min("account_id").alias("first"), F.count(F.lit(1)).alias("n"))
    second = named.join(first, "name").where("account_id != first").groupBy("name").agg(F.min("account_id").alias("second"))
    groups = first.join(second, "name", "left")

    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length("name") - 2, F.lit(1))), lambda i: F.substr("name", i, F.lit(3))))
    rows = first.select("name", F.explode(pieces).alias("piece"))
    ranked = (rows.join(rows.groupBy("piece").agg(F.count(F.lit(1)).alias("seen")), "piece").groupBy("name")
              .agg(F.sort_array(F.collect_list(F.struct("seen", "piece")))["piece"].alias("pieces")))
    size = F.size("pieces")
    rare = ranked.select("name", "pieces", F.explode(F.slice("pieces", F.lit(1), size - F.ceil(size * 4 / 5).cast("int") + 1)).alias("piece"))
    other = rare.select(F.col("name").alias("like"), F.col("pieces").alias("like_pieces"), "piece")
    common = F.size(F.array_intersect("pieces", "like_pieces"))
    every = F.size("pieces") + F.size("like_pieces") - common
    pairs = (rare.join(other, "piece").where((F.col("name") < F.col("like")) & (5 * F.least(size, F.size("like_pieces")) >= 4 * F.greatest(size, F.size("like_pieces"))))
             .where(5 * common >= 4 * every).select("name", "like", (common / every).alias("similarity")).distinct())
    both = pairs.unionByName(pairs.select(F.col("like").alias("name"), F.col("name").alias("like"), "similarity"))
    near = (both.join(first.select(F.col("name").alias("like"), "first", "n"), "like").groupBy("name")
            .agg(F.sum("n").alias("others"), F.min(F.struct((-F.col("similarity")).alias("less"), F.col("first").alias("id"))).alias("best")))

    own = F.when(F.col("n") > 1, F.struct(F.lit(-1.0).alias("less"), F.when(F.col("account_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("id")))
    return (named.join(groups, "name").join(near, "name", "left").withColumn("closest", F.least(own, F.col("best"))).where("closest is not null")
            .select("account_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("similar_accounts"),
                    F.col("closest.id").alias("closest_account"), (-F.col("closest.less")).alias("similarity")))
