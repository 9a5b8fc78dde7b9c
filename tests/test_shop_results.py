"""Returns, monthly figures, cohorts and segments over time, first orders, campaign groups, the wholesaler's customers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import churn, cohorts, lifecycle, results, sales, wholesale
from shoplytics.sources import schemas, tables
from tests.fixtures import items_g1, money, products_g1, ts, users_g1


def items_of(spark, rows):
    """Invented items from (order, user, product, time, status, price)."""
    data = [(i, o, u, p, 0, s, ts(c), None, None, None, money(x)) for i, (o, u, p, c, s, x) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ORDER_ITEM)


def typed_lines(spark, rows):
    """Invented typed sales lines from (order, quantity, price, sales, date, customer)."""
    raw = "ordernumber int, quantityordered decimal(18,4), priceeach decimal(18,4), sales decimal(18,4), orderdate date, customername string"
    day = lambda text: text and dt.date.fromisoformat(text)
    lines = spark.createDataFrame([(o, money(q), money(p), money(s), day(d), c) for o, q, p, s, d, c in rows], raw)
    return lines.select("*", *[F.lit("x").alias(c) for c in ("phone", "city", "country", "contactfullname")])


def test_returns_count_every_item_once(spark):
    items = items_g1(spark)
    got = results.returns_analysis(items, products_g1(spark).union(products_g1(spark)))
    rows = {(r["dimension"], r["value"]): r for r in got.collect()}
    assert tuple(rows["category", "Tops"])[2:] == (5, 1, 0, 0.2, money(10), money(0))
    assert tuple(rows["category", None])[2:] == (1, 0, 1, None, money(0), money(0))
    assert {r[0] for r in got.groupBy("dimension").agg(F.sum("items")).select("sum(items)").collect()} == {items.count()}


def test_countries_add_up_to_the_shop(spark, sf001):
    report = results.monthly_sales(*(read(spark, sf001) for read in (tables.order_items, tables.products, tables.users)))
    figures = ["items", "buyers", "new_buyers", "revenue", "gross_profit"]
    by_level = {level: {r["month"]: tuple(r)[1:] for r in report.filter(F.col("level") == level).groupBy("month").agg(
        *[F.sum(c) for c in figures]).collect()} for level in ("shop", "country")}
    assert by_level["shop"] == by_level["country"] and by_level["shop"]


def test_yearly_labels_of_a_bounded_history(spark):
    items = items_of(spark, [(1, 1, 1, "2022-03-01 00:00:00", "Complete", 1), (2, 1, 1, "2023-10-01 00:00:00", "Complete", 1),
                             (3, 2, 1, "2023-12-31 00:00:01", "Complete", 1), (4, 3, 1, "2022-12-31 00:00:00", "Returned", 1)])
    label = lambda **period: {(r["year"], r["user_id"]): r["cus_category"] for r in churn.yearly_labels(items, **period).collect()}
    assert label() == {(2022, 1): "churn", (2023, 1): "churn"}
    assert label(days=91) == {(2022, 1): "churn", (2023, 1): "normal"}
    assert label(start="2023-01-01", end="2023-11-01") == {(2023, 1): "normal"}


def test_cohorts_of_the_whole_history(spark):
    rows = [(1, 1, 1, "2021-12-31 00:00:00", "Complete", None), (2, 1, 1, "2023-01-01 00:00:00", "Complete", 5),
            (3, 2, 1, "2021-12-01 00:00:00", "Complete", None), (4, 3, 1, "2023-01-05 00:00:00", "Complete", 2)]
    items = items_of(spark, rows)
    got = [tuple(r) for r in cohorts.full_history(items).collect()]
    assert got == [("2021-12", 1, 2, None, 100.0), ("2021-12", 14, 1, money(5), 50.0), ("2023-01", 1, 1, money(2), 100.0)]
    assert [tuple(r) for r in cohorts.full_history(items, start="2022-01-01").collect()] == got[2:]
    assert [tuple(r) for r in cohorts.full_history(items, end="2022-01-01").collect()] == got[:1]


def test_first_orders(spark):
    rows = [(1, 1, 10, "2023-01-01 00:00:00", "Returned", 1), (1, 1, 11, "2023-01-01 00:00:00", "Complete", 9),
            (2, 1, 10, "2023-04-01 12:00:00", "Complete", 5),  # 90 days and a half later
            (3, 2, 10, "2023-01-01 00:00:00", None, 2), (3, 2, 10, "2023-02-01 00:00:00", "Complete", 2),  # the same order
            (4, 3, 99, "2023-11-01 00:00:00", "Complete", 1), (5, 4, 99, "2023-12-01 00:00:00", "Complete", 1)]
    goods = products_g1(spark)
    got = {(r[0], r[1]): (r[2], r[3]) for r in lifecycle.first_order_effects(items_of(spark, rows + rows), goods.union(goods)).collect()}
    assert got == {("outcome", "returned"): (1, 1), ("outcome", "kept"): (1, 0), ("discount", "yes"): (1, 1),
                   ("discount", "no"): (1, 0), ("category", "Tops"): (2, 1), ("category", "Coats"): (1, 1)}


def test_campaign_groups(spark):
    people = spark.range(100).select(F.col("id").alias("user_id"), F.when(F.col("id") < 15, "A").when(F.col("id") < 30, "B").alias("country"))
    groups = lambda df, **k: {r["user_id"]: r["test_group"] for r in lifecycle.campaign_groups(df, **k).collect()}
    first = groups(people)
    held = {u for u, g in first.items() if g == "hold_back"}
    assert [len(held & set(ids)) for ids in (range(15), range(15, 30), range(30, 100))] == [2, 2, 7] and len(first) == 100
    assert groups(people.orderBy(F.desc("user_id"))) == first != groups(people, seed=2)
    more = people.union(spark.range(100, 150).select("id", F.lit("A")))
    assert {u: g for u, g in groups(more).items() if 15 <= u < 100} == {u: g for u, g in first.items() if u >= 15}


def test_customers_of_the_wholesaler(spark):
    lines = typed_lines(spark, [(1, 1, 1, 5, "2024-01-01", "Ab Ltd"), (2, 1, 1, None, "2024-01-03", "AB LTD"), (3, 1, 1, 2, None, "ab ltd"),
                                (4, 1, 1, 7, "2024-01-05", "Once"), (5, 1, 1, None, None, "Undated")])
    got = {r["customer"]: tuple(r)[1:6] for r in wholesale.sales_customers(lines).collect()}
    assert got == {"ab ltd": (3, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 3, money(7)),
                   "once": (1, dt.date(2024, 1, 5), dt.date(2024, 1, 5), 1, money(7)), "undated": (1, None, None, 1, money(0))}
    assert wholesale.overdue_customers(lines).count() == 0  # silent for as long as before, not longer
    later = lines.union(typed_lines(spark, [(6, 1, 1, 1, "2024-01-06", "Once")]))
    assert [tuple(r) for r in wholesale.overdue_customers(later).collect()] == [("ab ltd", 2, dt.date(2024, 1, 3), 2.0, 2, 3, money(5))]


@pytest.mark.parametrize("line,repaired", [
    ((1, 3, "0.3333", None), (3, "0.3333", "0.9999")), ((1, None, 3, 10), ("3.3333", 3, 10)), ((1, 8, None, "0.0004"), (8, "0.0001", "0.0004")),
    ((1, None, 0, 10), (None, 0, 10)), ((1, None, None, 10), (None, None, 10)), ((1, "9e13", "9e13", None), ("9e13", "9e13", None)),
    ((1, 3, 3, 1), (3, 3, 1)),
])
def test_amounts_follow_from_each_other(spark, line, repaired):
    exact = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.0001"))
    rows = typed_lines(spark, [(*line, "2024-01-01", "c")])
    once = wholesale.repair_sales(rows)
    got = once.select("quantityordered", "priceeach", "sales").first()
    assert tuple(got) == tuple(exact(x) for x in repaired)
    assert wholesale.repair_sales(once).collect() == once.collect()


def test_dates_come_from_the_same_order(spark):
    lines = typed_lines(spark, [(1, 1, 1, 1, "2024-01-01", "a"), (1, 1, 1, 1, None, "b"), (2, 1, 1, 1, "2024-01-01", "c"),
                                (2, 1, 1, 1, "2024-01-02", "d"), (2, 1, 1, 1, None, "e"), (3, 1, 1, 1, None, "f")])
    got = dict(wholesale.repair_sales(lines).select("customername", F.col("orderdate").cast("string")).collect())
    assert got == {"a": "2024-01-01", "b": "2024-01-01", "c": "2024-01-01", "d": "2024-01-02", "e": None, "f": None}
