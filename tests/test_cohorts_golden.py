"""Cohort operators on the hand-built case."""

from shoplytics.operators import cohorts
from tests.fixtures import items_g1, users_g1


def test_cells(spark):
    activity = cohorts.cohort_activity(items_g1(spark))
    got = sorted((r["cohort_date"], r["index"], r["revenue"], r["customer"]) for r in activity.collect())
    assert got == [("2023-01", 1, 300.0, 1), ("2023-01", 2, 700.0, 1), ("2023-10", 1, 200.5, 2)]


def test_row_level_matches_cells(spark):
    items = items_g1(spark)
    indexed = cohorts.cohort_index(cohorts.first_purchases(items))
    got = sorted((r["cohort_date"], r["index"], r["user_id"]) for r in indexed.collect())
    assert got == [("2023-01", 1, 3), ("2023-01", 2, 3), ("2023-10", 1, 1), ("2023-10", 1, 2)]


def test_retention(spark):
    matrix = cohorts.cohort_matrix(cohorts.cohort_activity(items_g1(spark)))
    retention = {r["cohort_date"]: [r[f"t{k}"] for k in range(1, 13)]
                 for r in cohorts.cohort_retention(matrix).collect()}
    assert retention["2023-01"] == [100.0, 100.0] + [0.0] * 10
    assert retention["2023-10"] == [100.0] + [0.0] * 11


def test_by_country_sums_to_matrix(spark):
    items, users = items_g1(spark), users_g1(spark)
    by_country = cohorts.cohort_retention_by_country(items, users).collect()
    matrix = {r["cohort_date"]: r["t1"] for r in
              cohorts.cohort_matrix(cohorts.cohort_activity(items)).collect()}
    sums = {}
    for r in by_country:
        sums[r["cohort_date"]] = sums.get(r["cohort_date"], 0) + r["t1"]
    assert sums == matrix


def test_dashboard_cells_hold_exact_counts(spark):
    items = items_g1(spark)
    exact = {(r["cohort_date"], r["index"]): r["customer"]
             for r in cohorts.cohort_activity(items).collect()}
    cells = {(r["cohort_date"], r["index"]): r["customer"]
             for r in cohorts.dashboard_cells(items).collect()}
    assert cells == {k: float(v) for k, v in exact.items()}


def test_customer_value_on_built_rows(spark):
    from datetime import datetime as ts
    from decimal import Decimal
    from shoplytics.operators import cohorts
    items = spark.createDataFrame(
        [
            (7, 100, "Complete", ts(2022, 11, 30, 23, 0), Decimal("10.00")),
            (7, 100, "Complete", ts(2022, 11, 30, 23, 1), Decimal("5.50")),  # same order
            (7, 101, "Cancelled ", ts(2023, 2, 1), None),   # padded text still counts
            (7, 102, "Cancelled", ts(2024, 6, 1), Decimal("99.00")),  # excluded
            (7, 103, "Shipped", None, Decimal("1.00")),     # no time: not a purchase
            (8, 200, None, ts(2023, 1, 1), Decimal("3.00")),  # NULL status excluded
            (None, 300, "Complete", ts(2023, 1, 1), Decimal("4.00")),
        ],
        "user_id long, order_id long, status string, created_at timestamp_ntz, "
        "sale_price decimal(18,4)")
    rows = cohorts.customer_value(items).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["user_id"], r["orders"], r["items"], r["revenue"], r["months_active"]) == \
        (7, 2, 3, Decimal("15.5000"), 4)
    assert r["first_purchase"] == ts(2022, 11, 30, 23, 0)
    assert r["last_purchase"] == ts(2023, 2, 1)


def test_revenue_retention_zero_first_month(spark):
    from shoplytics.operators import cohorts
    matrix = spark.createDataFrame(
        [("2023-01", 200.0, 50.0), ("2023-02", 0.0, 10.0)],
        "cohort_date string, r1 double, r2 double")
    got = {r["cohort_date"]: (r["r1"], r["r2"])
           for r in cohorts.cohort_revenue_retention(matrix, periods=2).collect()}
    assert got == {"2023-01": (100.0, 25.0), "2023-02": (None, None)}
