"""Reports over other periods than the default one."""

import datetime as dt

from shoplytics.cli import REPORTS

YEAR = {"start": "2022-01-01", "end": "2022-12-31"}


def test_churn_of_another_year(spark, sf001):
    labels = REPORTS["churn_labels"](spark, sf001, days=60, **YEAR)
    rows = labels.collect()
    assert rows and {r.latest_date.year for r in rows} == {2022}
    assert all((r.cus_category == "churn") == ((dt.datetime(2022, 12, 31) - r.latest_date).days > 60) for r in rows)
    assert REPORTS["churn_by_brand"](spark, sf001, **YEAR).count() > 0
    swept = REPORTS["churn_threshold_sweep"](spark, sf001, thresholds=[60], **YEAR).collect()
    assert [(r.threshold, r.number_churn) for r in swept] == [(60, sum(r.cus_category == "churn" for r in rows))]


def test_cohorts_of_another_year(spark, sf001):
    for name in ("cohort_matrix", "cohort_index"):
        months = {r.cohort_date for r in REPORTS[name](spark, sf001, **YEAR).select("cohort_date").distinct().collect()}
        assert months and all(m.startswith("2022") for m in months)
