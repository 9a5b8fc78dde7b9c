"""Buyers who return, lapse and can be won back; baskets, significance and the forecast."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import baskets, churn, forecast, lifecycle, significance
from shoplytics.sources import schemas, tables
from tests.fixtures import money, products_g1, ts, users_g1


def items_of(spark, rows):
    """(user, order, product, time, status, price) as order items."""
    return spark.createDataFrame(
        [(n, o, u, p, 0, status, ts(time), None, None, None, money(price))
         for n, (u, o, p, time, status, price) in enumerate(rows)], schemas.ORDER_ITEM)


def bought(*purchases, status="Complete"):
    return [(u, n, 10, time, status, 5) for n, (u, time) in enumerate(purchases)]


def test_second_purchase_curve_on_built_buyers(spark):
    items = items_of(spark, bought(
        (1, "2023-01-01 10:00:00"), (1, "2023-01-01 23:00:00"), (1, "2023-01-03 01:00:00"),  # returns after 2 days
        (2, "2023-01-01 10:00:00"), (2, "2023-01-06 10:00:00"), (2, "2023-01-07 10:00:00"),  # after 5
        (3, "2023-01-08 10:00:00"),                                                          # watched for 3 days
        (4, "2023-01-11 00:00:00"))                                                          # watched for 0 days
        + bought((3, "2023-01-09 10:00:00"), status="Returned") + bought((4, None)))
    rows = [tuple(r) for r in lifecycle.second_purchase_curve(items).orderBy("day").collect()]
    assert [r[:3] for r in rows] == [(2, 3, 1), (5, 1, 1)]
    assert [r[3] for r in rows] == pytest.approx([1 / 3, 1.0])
    assert lifecycle.second_purchase_curve(items.filter("false")).count() == 0
    assert lifecycle.second_purchase_curve(items.union(items)).exceptAll(lifecycle.second_purchase_curve(items)).count() == 0


def test_customer_flow_on_built_buyers(spark):
    items = items_of(spark, bought(
        (1, "2023-01-31 23:00:00"),                              # active until 2023-05-02 23:00
        (2, "2023-01-01 00:00:00"), (2, "2023-06-30 12:00:00"),  # lapses in April, comes back in June
        (3, "2023-06-01 00:00:00")))
    rows = {r["month"]: tuple(r)[1:] for r in lifecycle.customer_flow_by_month(items).collect()}
    assert rows == {"2023-01": (2, 0, 0, 2), "2023-02": (0, 0, 0, 2), "2023-03": (0, 0, 0, 2), "2023-04": (0, 0, 1, 1),
                    "2023-05": (0, 0, 1, 0), "2023-06": (1, 1, 0, 2)}
    assert lifecycle.customer_flow_by_month(items.filter("false")).count() == 0


@pytest.mark.parametrize("days", [30, 90, 200])
def test_customer_flow_adds_up(spark, sf001, days):
    before = 0
    for r in lifecycle.customer_flow_by_month(tables.order_items(spark, sf001), days).collect():
        assert r["active"] == before + r["new_customers"] + r["reactivated"] - r["lapsed"]
        before = r["active"]


def test_baskets_count_an_order_once(spark):
    rows = [(1, 1, 10, None, "Complete", 5), (1, 1, 11, None, "Complete", 5), (1, 1, 12, None, "Complete", 5),
            (1, 2, 10, None, "Complete", 5), (1, 3, 11, None, "Complete", 5), (1, 3, 10, None, "Cancelled", 5)]
    pairs = baskets.bought_together(items_of(spark, rows + rows[:2]), products_g1(spark).union(products_g1(spark)))
    assert [tuple(r) for r in pairs.collect()] == [("Coats", "Tops", 1, 2, 2, 0.75)]


@pytest.mark.parametrize("x,df,p", [
    # upper tails from standard tables and closed forms
    (3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05), (18.307038053275146, 10, 0.05),
    (24.995790139728616, 15, 0.05), (0.0, 4, 1.0), (50.0, 2, math.exp(-25)), (124.34211340400407, 100, 0.05), (2105.0, 2000, 0.0503),
])
def test_chi_square_tail(spark, x, df, p):
    got = spark.range(1).select(significance.chi_square_tail(F.lit(x), F.lit(df))).first()[0]
    assert got == pytest.approx(p, abs=1e-6 if df < 2000 else 2e-3)


def test_significance_on_built_customers(spark):
    users = users_g1(spark).union(users_g1(spark))
    labels = spark.createDataFrame([(i, "churn" if i in (1, 2, 3) else "normal") for i in range(1, 8)], "user_id long, cus_category string")
    got = {r["dimension"]: r for r in significance.churn_dimension_significance(users, labels).collect()}
    assert set(got) == set(significance.DIMENSIONS)
    # women 2 of 2 churned, men 0 of 3; one gender is unknown
    assert tuple(got["gender"])[1:4] == (5, pytest.approx(5.0), 1)
    assert got["gender"]["cramers_v"] == pytest.approx(1.0)
    same = significance.churn_dimension_significance(users, labels.filter("cus_category = 'churn'")).collect()
    assert {tuple(r)[2:] for r in same} == {(0.0, 0, 1.0, 0.0)}


def test_significance_equals_a_plain_version(spark, sf001):
    items, users = tables.order_items(spark, sf001), tables.users(spark, sf001)
    labels = dict(churn.buyer_labels(items).select("user_id", "cus_category").collect())
    table = {}
    for uid, country in set(users.select("id", "country").collect()):
        if uid in labels and country is not None:
            table.setdefault(country, [0, 0])[labels[uid] == "churn"] += 1
    n = sum(map(sum, table.values()))
    columns = [sum(c) for c in zip(*table.values())]
    x = sum((row[j] - sum(row) * columns[j] / n) ** 2 / (sum(row) * columns[j] / n) for row in table.values() for j in (0, 1))
    got = significance.churn_dimension_significance(users, churn.buyer_labels(items)).filter("dimension = 'country'").first()
    assert (got["customers"], got["degrees_of_freedom"]) == (n, len(table) - 1)
    assert got["chi_square"] == pytest.approx(x)


def test_win_back_ties_and_guest(spark):
    users = users_g1(spark).withColumn("email", F.when(F.col("id") != 2, F.concat("first_name", F.lit("@mail.example"))))
    rows = [(1, 1, 10, "2023-03-01 00:00:00", "Complete", 5), (1, 1, 11, "2023-03-02 00:00:00", "Complete", None),
            (2, 2, 10, "2023-03-01 00:00:00", "Complete", 5), (3, 3, 99, "2023-10-01 00:00:00", "Complete", None),
            (4, 4, 10, "2023-10-01 00:00:01", "Complete", 5)]
    got = lifecycle.win_back_list(items_of(spark, rows), products_g1(spark), users.union(users)).orderBy("user_id").collect()
    assert [(r["user_id"], r["latest_date"], r["spend"], r["favourite_category"]) for r in got] == [
        (1, dt.datetime(2023, 3, 2), money(5), "Coats"), (3, dt.datetime(2023, 10, 1), money(0), None)]


def test_forecast_doesnt_see_later_rows(spark, sf001):
    items = tables.order_items(spark, sf001).filter("user_id <> 1")
    forecasts, errors = forecast.spend_forecast(items)
    early, _ = forecast.spend_forecast(items.filter(F.col("created_at") <= churn.END))
    a, b = (dict(f.select("user_id", "predicted_spend").collect()) for f in (forecasts, early))
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-6) and a[k] >= 0 for k in a)
    assert early.agg(F.sum("actual_spend")).first()[0] == 0
    assert errors.first()["mean_error"] < errors.first()["mean_error_repeat"]


def test_forecast_ranks_buyers(spark):
    import os
    from tests.conftest import data_root
    forecasts, _ = forecast.spend_forecast(tables.order_items(spark, os.path.join(data_root(), "sf0.1")))
    rows = sorted(((r["predicted_spend"], float(r["actual_spend"])) for r in forecasts.collect()), reverse=True)
    tenth = len(rows) // 10
    mean = lambda part: sum(actual for _, actual in part) / len(part)
    assert mean(rows[:tenth]) > 1.2 * mean(rows[tenth:])


def test_forecast_without_history_is_zero(spark):
    items = items_of(spark, bought((1, "2023-12-30 00:00:00"), (1, "2024-01-05 00:00:00")))
    forecasts, _ = forecast.spend_forecast(items)
    assert [tuple(r) for r in forecasts.collect()] == [(1, 0.0, money(5))]
