"""Approximate reports stay inside their promised bounds on sample data."""

from pyspark.sql import functions as F

from shoplytics.cli import REPORTS


def test_approx_cohort_customers(spark, sf001):
    exact = {(r["cohort_date"], r["index"]): (r["customer"], r["revenue"])
             for r in REPORTS["cohort_activity"](spark, sf001).collect()}
    approx = {(r["cohort_date"], r["index"]): (r["customer"], r["revenue"])
              for r in REPORTS["approx_cohort_customers"](spark, sf001).collect()}
    assert set(approx) == set(exact)
    for cell, (n, revenue) in exact.items():
        est, rev = approx[cell]
        assert abs(est - n) <= 0.05 * n
        if n <= 100:
            assert est == n
        assert rev == revenue


def test_approx_quantity_fences(spark, sf001):
    from shoplytics.operators import sales
    from shoplytics.sources import tables
    typed = sales.typed_sales(tables.sales_raw(spark, sf001))
    values = sorted(float(r[0]) for r in typed.select("quantityordered").dropna().collect())
    n = len(values)
    f = REPORTS["approx_quantity_fences"](spark, sf001).collect()[0]
    for q, p in ((f["q1"], 0.25), (f["q3"], 0.75)):
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks, "quartile must be a value present in the data"
        assert min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n
    assert f["lower"] == f["q1"] - 1.5 * f["iqr"]


def test_approx_product_frequency(spark, sf001):
    exact = {r["product_name"]: r["frequency"]
             for r in REPORTS["product_frequency"](spark, sf001).collect()}
    n = sum(exact.values())
    approx = {r["product_name"]: r["frequency"]
              for r in REPORTS["approx_product_frequency"](spark, sf001).collect()}
    for name, f in exact.items():
        if f >= 0.002 * n:
            assert name in approx
        if f < 0.0005 * n:
            assert name not in approx
    for name, est in approx.items():
        assert abs(est - exact[name]) <= 0.0005 * n


def test_approx_rfm_scores_within_one(spark, sf001):
    exact = REPORTS["rfm_scores"](spark, sf001).alias("e")
    approx = REPORTS["approx_rfm_scores"](spark, sf001).alias("a")
    joined = exact.join(approx, "customername")
    assert joined.count() == exact.count()
    for s in ("r_score", "f_score", "m_score"):
        assert joined.filter(F.abs(F.col(f"e.{s}") - F.col(f"a.{s}")) > 1).count() == 0


def _brand_rows(spark, name, folder):
    return {r["brand"]: (r["number_all"], r["number_churn"], r["churn_perc"])
            for r in REPORTS[name](spark, folder).collect()}


def test_approx_churn_by_brand_bounds(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        exact = _brand_rows(spark, "churn_by_brand", folder)
        approx = _brand_rows(spark, "approx_churn_by_brand", folder)
        assert set(approx) <= set(exact)
        for brand, (n_all, n_churn, perc) in exact.items():
            if n_all >= 1000:
                assert brand in approx
            if brand in approx:
                a_all, a_churn, a_perc = approx[brand]
                assert abs(a_all - n_all) <= 0.02 * n_all
                assert abs(a_churn - n_churn) <= 0.02 * n_churn
                assert abs(a_perc - perc) <= 0.02
