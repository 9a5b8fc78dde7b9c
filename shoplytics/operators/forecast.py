"""What each buyer will spend next, learned from what buyers spent before.

The model learns from an earlier moment of the same history: what was known of
each buyer then, and what the buyer spent in the days that followed. It sees
nothing created after the moment that the forecast is made at.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.expressions import EXCLUDED_STATUSES, not_excluded, ts_literal
from shoplytics.operators import churn
from shoplytics.sources.store import materialise

#: Days over which earlier spending is summed for the model.
WINDOWS = (30, 90, 180, 365)
FEATURES = [*[f"spent_{w}" for w in WINDOWS], "spent_ever", "orders", "silent_days", "known_days"]
LOGS = [f"log_{c}" for c in FEATURES]


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


def spending_history(items: DataFrame, as_of, days: int = 90, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """What is known of each buyer at ``as_of``, and ``spend`` in the ``days`` days after it.

    One row per buyer with a valid purchase at or before ``as_of``; ``spend``
    covers (as_of, as_of + days], ``spent_before`` as many days before.
    """
    now, time = ts_literal(as_of), F.col("created_at")
    price = F.coalesce("sale_price", F.lit(0))
    past = time <= now
    bought = items.filter(F.col("user_id").isNotNull() & (time <= now + _days(days)) & not_excluded("status", excluded))
    known = bought.groupBy("user_id").agg(
        *[F.sum(F.when(past & (time > now - _days(w)), price).otherwise(0)).cast("double").alias(f"spent_{w}")
          for w in WINDOWS],
        F.sum(F.when(past, price).otherwise(0)).cast("double").alias("spent_ever"),
        F.count_distinct(F.when(past, F.col("order_id"))).cast("double").alias("orders"),
        F.datediff(now, F.max(F.when(past, time))).cast("double").alias("silent_days"),
        F.datediff(now, F.min(time)).cast("double").alias("known_days"),
        F.sum(F.when(past & (time > now - _days(days)), price).otherwise(0)).cast("double").alias("spent_before"),
        F.sum(F.when(~past, price).otherwise(0)).cast("decimal(28,4)").alias("spend"),
        F.min(time).alias("_first"))
    return known.filter(F.col("_first") <= now).drop("_first")


def _model_input(history: DataFrame) -> DataFrame:
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    return history.withColumns({f"log_{c}": log(c) for c in [*FEATURES, "spend"]})


def spend_forecast(items: DataFrame, as_of=churn.END, days: int = 90,
                   excluded=EXCLUDED_STATUSES) -> tuple[DataFrame, DataFrame]:
    """(forecasts, errors) for what each buyer spends in the ``days`` days after ``as_of``.

    forecasts: ``user_id, predicted_spend, actual_spend``, one row per buyer with
    a valid purchase by then; actual_spend is 0 where nothing followed.
    errors, one row: ``buyers, mean_predicted, mean_actual, mean_error`` and
    ``mean_error_repeat``, the mean absolute errors of the forecast and of the
    plain guess that everybody spends the same as in the last ``days`` days.

    A linear regression predicts the logarithm of the amount, so that a few large
    accounts don't rule it. Its results are scaled so that their total was right
    at the earlier moment. If nobody had bought ``days`` days earlier, or nobody
    bought since, there is nothing to learn and the forecast is 0.
    """
    now = ts_literal(as_of)
    past = items.filter(F.col("created_at") <= now)
    before = materialise(spending_history(past, now - _days(days), days, excluded))
    today = materialise(spending_history(items, now, days, excluded))
    if before.filter("spend > 0").isEmpty():
        scored = today.withColumn("predicted_spend", F.lit(0.0))
    else:
        learner = LinearRegression(labelCol="log_spend", predictionCol="log_predicted", regParam=0.01)
        model = Pipeline(stages=[VectorAssembler(inputCols=LOGS, outputCol="features"), learner]).fit(_model_input(before))
        amount = F.expm1(F.greatest(F.col("log_predicted"), F.lit(0.0)))
        scale = model.transform(_model_input(before)).select(F.try_divide(F.sum("spend"), F.sum(amount))).first()[0]
        scored = model.transform(_model_input(today)).withColumn("predicted_spend", amount * float(scale or 0))
    off = lambda guess: F.avg(F.abs(F.col("spend") - F.col(guess)))
    errors = scored.agg(F.count(F.lit(1)).alias("buyers"), F.avg("predicted_spend").alias("mean_predicted"),
                        F.avg("spend").cast("double").alias("mean_actual"), off("predicted_spend").alias("mean_error"),
                        off("spent_before").alias("mean_error_repeat"))
    return scored.select("user_id", "predicted_spend", F.col("spend").alias("actual_spend")), errors
