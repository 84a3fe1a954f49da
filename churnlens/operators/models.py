"""Churn-risk model: account features from contracts, usage and support, a
gradient-boosted classifier trained on held-in accounts, scores for all.

Features are aggregated per account with Spark (each table reduced to one row
per account before joining) and the model is Spark ML, so training and scoring
run distributed. Churn labels and churn events are never used as features.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category_or

AS_OF = _dt.date(2025, 12, 31)
CATEGORICAL = ("plan_tier", "industry", "country", "referral_source")


def account_features(accounts: DataFrame, subs: DataFrame, usage: DataFrame,
                     tickets: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per distinct account id with numeric and categorical features.

    Inputs are staged; ``usage`` holds current versions.
    """
    acct = (accounts.groupBy("account_id")
            .agg(F.max("seats").alias("acct_seats"), F.max(F.col("is_trial").cast("int")).alias("acct_trial"),
                 F.min("signup_date").alias("signup"),
                 *[F.first(norm_category_or(c), ignorenulls=True).alias(c) for c in CATEGORICAL]))
    open_sub = F.col("end_date").isNull() | (F.col("end_date") >= F.lit(as_of))
    per_sub_usage = (usage.where(F.col("subscription_id").isNotNull())
                     .groupBy("subscription_id")
                     .agg(F.sum("usage_count").alias("u_count"), F.sum("error_count").alias("u_err"),
                          F.count(F.lit(1)).alias("u_rows"), F.max("usage_date").alias("u_last"),
                          F.countDistinct("usage_date").alias("u_days"),
                          F.countDistinct(F.lower(F.trim("feature_name"))).alias("u_feat")))
    sub = (subs.join(per_sub_usage, "subscription_id", "left").groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("n_subs"), F.count(F.when(open_sub, 1)).alias("n_open"),
                F.sum("mrr_amount").cast("double").alias("mrr_total"),
                F.avg("seats").alias("avg_seats"),
                F.sum(F.col("upgrade_flag").cast("int")).alias("n_up"),
                F.sum(F.col("downgrade_flag").cast("int")).alias("n_down"),
                F.sum(F.col("auto_renew_flag").cast("int")).alias("n_renew"),
                F.sum(F.col("is_trial").cast("int")).alias("n_trial_subs"),
                F.max("end_date").alias("last_end"), F.max("start_date").alias("last_start"),
                F.sum("u_count").alias("usage_total"), F.sum("u_err").alias("errors"),
                F.sum("u_rows").alias("usage_rows"), F.max("u_last").alias("last_usage"),
                F.sum("u_days").alias("usage_days"), F.max("u_feat").alias("n_features")))
    tk = (tickets.groupBy("account_id")
          .agg(F.count(F.lit(1)).alias("tickets"),
               F.sum(F.col("escalation_flag").cast("int")).alias("escalations"),
               F.avg("satisfaction_score").alias("satisfaction"),
               F.avg("resolution_time_hours").alias("resolution_hours"),
               F.avg("first_response_time_minutes").alias("first_response")))
    def days_to(c: str):
        return F.datediff(F.lit(as_of), F.col(c)).cast("double")

    out = (acct.where(F.col("account_id").isNotNull())
           .join(sub, "account_id", "left").join(tk, "account_id", "left")
           .withColumn("tenure_days", days_to("signup"))
           .withColumn("days_since_usage", days_to("last_usage"))
           .withColumn("days_since_end", days_to("last_end"))
           .withColumn("days_since_start", days_to("last_start"))
           .drop("signup", "last_usage", "last_end", "last_start"))
    return out


def _numeric(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if c != "account_id" and c not in CATEGORICAL and t != "string"]


def train_churn_model(features: DataFrame, labels: DataFrame, test: F.Column, seed: int = 7
                      ) -> tuple[PipelineModel, DataFrame, float]:
    """Fit on non-test accounts; return the model, scores of all accounts and test AUC."""
    num = _numeric(features)
    data = (features.join(labels, "account_id")
            .fillna(-1.0, subset=num).fillna("unknown", subset=list(CATEGORICAL))
            .withColumn("is_test", test)
            .withColumn("label", F.col("churn_flag").cast("double")))
    data = data.persist()
    index = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                          handleInvalid="keep").fit(data.where(~F.col("is_test")))
    # A tree needs a bin for every category, the unknown one included.
    bins = max(64, *(len(labels) + 1 for labels in index.labelsArray))
    asm = VectorAssembler(inputCols=num + [f"{c}_ix" for c in CATEGORICAL], outputCol="_vec",
                          handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_vec", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed, maxBins=bins)
    model = Pipeline(stages=[index, asm, gbt]).fit(data.where(~F.col("is_test")))
    scored = model.transform(data).withColumn("churn_probability",
                                              vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored.where("is_test"))
    return model, scored.select("account_id", "churn_probability", "is_test"), auc
