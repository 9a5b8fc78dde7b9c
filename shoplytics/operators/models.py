"""Models on top of the analytical tables, trained with Spark ML.

* :func:`rfm_clusters` groups customers by standardised recency, frequency
  and monetary value with k-means (iterative refinement of k centres).
* :func:`churn_model` fits a logistic regression that predicts the 90-day
  churn label of a buyer from user attributes and purchase history, and
  scores every buyer. Buyers are split into training and held-out sets by a
  hash of their id, so the split is stable across runs.

Both train distributed (``pyspark.ml``); the fitted models are small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.expressions import EXCLUDED_STATUSES, not_excluded, ts_literal
from shoplytics.operators import churn


def rfm_clusters(metrics: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 50,
                 customer: str = "customername") -> DataFrame:
    """``customer, r, f, m, cluster`` with k-means over standardised r, f, m.

    A customer without one of them fails the job.
    """
    assembler = VectorAssembler(inputCols=["r", "f", "m"], outputCol="_raw",
                                handleInvalid="error")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                    predictionCol="cluster")
    data = metrics.select(customer, F.col("r").cast("double").alias("r"),
                          F.col("f").cast("double").alias("f"),
                          F.col("m").cast("double").alias("m"))
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(data)
    out = model.transform(data)
    return out.select(customer, F.col("r").cast("int"), F.col("f").cast("bigint"), "m",
                      F.col("cluster").cast("int"))


def buyer_features(items: DataFrame, users: DataFrame, labels: DataFrame,
                   start=churn.START, end=churn.END, days: int = churn.CHURN_DAYS,
                   excluded=EXCLUDED_STATUSES) -> DataFrame:
    """One row per labelled buyer with model features and the label.

    The label says whether a buyer bought in the last ``days`` days before
    ``end``, so all features stop where those days begin: they use what was
    bought and returned up to then. An item returned later counts as bought.
    ``known`` is false for buyers who had bought nothing by then.
    """
    start_ts = ts_literal(start)
    cutoff = ts_literal(end) - F.make_dt_interval(F.lit(days))
    is_returned = F.col("status") == "Returned"
    back = F.coalesce(F.col("returned_at") <= cutoff, F.lit(False))
    early = items.filter(F.col("created_at") <= cutoff)
    bought = early.filter(not_excluded("status", excluded) | is_returned & ~back)
    in_year = F.col("created_at") >= start_ts
    history = bought.groupBy("user_id").agg(
        F.count_if(in_year).alias("items_in_year"),
        F.count_distinct(F.when(in_year, F.col("order_id"))).alias("orders_in_year"),
        F.coalesce(F.sum(F.when(in_year, F.col("sale_price"))), F.lit(0)).cast("double")
        .alias("spend_in_year"),
        F.count_if(~in_year).alias("items_before"),
        F.min("created_at").alias("_first"))
    returned = (early.filter(is_returned & back)
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("returns")))
    one_user = (users.groupBy("id").agg(
        F.first("age", ignorenulls=True).alias("age"),
        F.first("gender", ignorenulls=True).alias("gender"),
        F.first("traffic_source", ignorenulls=True).alias("traffic_source"),
        F.first("country", ignorenulls=True).alias("country"),
        F.min("created_at").alias("_signup")))
    base = labels.select("user_id", "cus_category")
    joined = (base.join(history, "user_id", "left")
              .join(returned, "user_id", "left")
              .join(one_user, base["user_id"] == one_user["id"], "left"))
    return joined.select(
        "user_id", "cus_category", F.col("_first").isNotNull().alias("known"),
        F.when(F.col("cus_category") == "churn", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.col("age"), F.lit(-1)).cast("double").alias("age"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("traffic_source"), F.lit("unknown")).alias("traffic_source"),
        F.coalesce(F.col("country"), F.lit("unknown")).alias("country"),
        F.coalesce(F.col("items_in_year"), F.lit(0)).cast("double").alias("items_in_year"),
        F.coalesce(F.col("orders_in_year"), F.lit(0)).cast("double").alias("orders_in_year"),
        F.coalesce(F.col("spend_in_year"), F.lit(0.0)).alias("spend_in_year"),
        F.coalesce(F.col("items_before"), F.lit(0)).cast("double").alias("items_before"),
        F.coalesce(F.col("returns"), F.lit(0)).cast("double").alias("returns"),
        F.coalesce(F.datediff(start_ts, F.col("_signup")), F.lit(-1)).cast("double")
        .alias("tenure_days"),
        F.coalesce(F.datediff(F.col("_first"), start_ts), F.lit(-1)).cast("double")
        .alias("days_first_to_start"))


NUMERIC = ["age", "age_missing", "items_in_year", "orders_in_year", "spend_in_year",
           "items_before", "returns", "tenure_days", "days_first_to_start"]
CATEGORICAL = ["gender", "traffic_source", "country"]


def is_training(user_id, holdout_percent: int = 20):
    """Stable split: about ``holdout_percent`` % of buyers are held out."""
    return F.pmod(F.xxhash64(user_id), F.lit(100)) >= F.lit(holdout_percent)


def churn_model(features: DataFrame, holdout_percent: int = 20, reg_param: float = 0.01,
                max_iter: int = 100) -> tuple[DataFrame, float]:
    """Fit on the training buyers, score all; returns (scores, held-out AUC).

    Only known buyers are trained on or count for the AUC.

    Scores: ``user_id, cus_category, churn_probability, prediction, training``.
    """
    data = features.withColumn("training", F.col("known") & is_training(F.col("user_id"), holdout_percent))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL],
                                outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter)
    pipeline = Pipeline(stages=indexers + [encoder, assembler, scaler, lr])
    model = pipeline.fit(data.filter(F.col("training")))
    scored = model.transform(data)
    held_out = scored.filter(F.col("known") & ~F.col("training"))
    auc = float("nan")
    if held_out.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(held_out)
    out = scored.select("user_id", "cus_category",
                        vector_to_array("probability")[1].alias("churn_probability"),
                        F.when(F.col("prediction") == 1.0, "churn").otherwise("normal")
                        .alias("predicted_category"),
                        "training")
    return out, auc
