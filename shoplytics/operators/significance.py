"""Which differences in churn rate are more than chance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators import churn

DIMENSIONS = ("gender", "age_group", "traffic_source", "country")


def normal_tail(z: Column) -> Column:
    """Complementary error function of z >= 0, to within 1.5e-7.

    The rational approximation 7.1.26 of Abramowitz and Stegun.
    """
    t = 1 / (1 + 0.3275911 * z)
    poly = F.lit(0.0)
    for c in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
        poly = (poly + c) * t
    return poly * F.exp(-z * z)


def chi_square_tail(x: Column, df: Column) -> Column:
    """Probability that a chi-square variable with df degrees of freedom exceeds x.

    For whole df the tail is a finite sum of Poisson-like terms. Each term comes
    from the logarithm of the one before, so large tables don't overflow.
    """
    half = x / 2
    odd = df % 2
    # the first term is exp(-half) * half**s / gamma(s + 1), with s = 0 or 1/2
    start = F.struct((odd * (F.ln(half) / 2 - math.lgamma(1.5)) - half).alias("log"), F.lit(0.0).alias("sum"))
    terms = F.when(df > 1, F.sequence(F.lit(1), F.floor(df / 2).cast("int"))).otherwise(F.array().cast("array<int>"))
    added = F.aggregate(
        terms, start,
        lambda at, k: F.struct((at["log"] + F.ln(half / (k + odd / 2))).alias("log"),
                               (at["sum"] + F.exp(at["log"])).alias("sum")),
        lambda at: at["sum"])
    tail = added + F.when(odd == 1, normal_tail(F.sqrt(half))).otherwise(0.0)
    return F.when(x <= 0, 1.0).otherwise(F.least(F.lit(1.0), tail))


def churn_dimension_significance(users: DataFrame, labels: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Pearson's chi-square test of churn against each customer dimension.

    Columns ``dimension, customers, chi_square, degrees_of_freedom, p_value,
    cramers_v``. A small p value means that churn rates differ by more than
    chance; Cramer's V, from 0 to 1, says how strongly. Each labelled user counts
    once; users without a value are left out of that dimension. With a single
    value or label there is nothing to test: p is 1 and the rest is 0.
    """
    people = users.withColumn("age_group", churn.age_group(F.col("age")))
    one_each = people.groupBy(F.col("id").alias("user_id")).agg(
        F.max(F.struct(*[F.col(d).cast("string").alias(d) for d in dimensions])).alias("person"))
    labelled = one_each.join(labels.select("user_id", "cus_category"), "user_id")
    value = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"person.{d}").alias("value"))
                                for d in dimensions])).alias("_v")
    cells = (labelled.select("cus_category", value).select("cus_category", "_v.*").filter(F.col("value").isNotNull())
             .groupBy("dimension", "value")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cus_category") == "churn").alias("churned")))
    totals = cells.groupBy("dimension").agg(
        F.sum("n").alias("customers"), F.sum("churned").alias("all_churned"), F.count(F.lit(1)).alias("values"))
    share = F.col("all_churned") / F.col("customers")
    # both cells of a value differ from what is expected by the same number
    apart = F.try_divide(F.pow(F.col("churned") - F.col("n") * share, 2), F.col("n") * share * (1 - share))
    tests = cells.join(F.broadcast(totals), "dimension").groupBy("dimension").agg(
        F.first("customers").alias("customers"), F.sum(apart).alias("x"), (F.first("values") - 1).cast("int").alias("df"))
    names = users.sparkSession.createDataFrame([(d,) for d in dimensions], "dimension string")
    testable = (F.col("df") > 0) & F.col("x").isNotNull()
    done = F.broadcast(names).join(tests, "dimension", "left").select(
        "dimension", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.when(testable, F.col("x")).otherwise(0.0).alias("chi_square"),
        F.when(testable, F.col("df")).otherwise(0).alias("degrees_of_freedom"))
    return done.select(
        "*", F.when(F.col("degrees_of_freedom") > 0, chi_square_tail(F.col("chi_square"), F.col("degrees_of_freedom")))
        .otherwise(1.0).alias("p_value"),
        F.coalesce(F.sqrt(F.try_divide(F.col("chi_square"), F.col("customers"))), F.lit(0.0)).alias("cramers_v"))
