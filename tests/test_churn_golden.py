"""Churn operators on a hand-built case with boundary times, NULLs and ties."""

from pyspark.sql import functions as F

from shoplytics.operators import churn
from tests.fixtures import items_g1, products_g1, users_g1


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def _key(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def test_idle_days_and_labels(spark):
    labels = churn.buyer_labels(items_g1(spark))
    assert rows(labels, "user_id", "days_idle", "cus_category") == [
        (1, 91, "churn"), (2, 90, "normal"), (3, 333, "churn"), (4, 0, "normal")]


def test_active_customers_and_countries(spark):
    items, users = items_g1(spark), users_g1(spark)
    active = churn.active_customers(users, items)
    assert sorted(r["id"] for r in active.collect()) == [1, 2, 3, 4]
    labelled = churn.labelled_customers(users, churn.buyer_labels(items))
    assert rows(churn.top_churn_countries(labelled), "country", "number") == [("A", 1), ("B", 1)]


def test_customer_rates(spark):
    labelled = churn.labelled_customers(users_g1(spark), churn.buyer_labels(items_g1(spark)))
    cols = ("number_all", "number_churn", "churn_perc")
    assert rows(churn.churn_rate(labelled, "gender"), "gender", *cols) == [("F", 2, 1, 0.5)]
    ages = churn.churn_rate(churn.with_age_group(labelled), "age_group")
    assert rows(ages, "age_group", *cols) == [("children", 1, 1, 1.0), ("senior", 1, 1, 1.0)]
    assert rows(churn.churn_rate(labelled, "traffic_source"), "traffic_source", *cols) == [
        ("Search", 3, 2, 0.67)]


def test_labelled_items_both_keys(spark):
    items, products = items_g1(spark), products_g1(spark)
    labels = churn.buyer_labels(items)
    by_user = churn.labelled_items(items, products, labels)
    assert sorted(r["id"] for r in by_user.collect()) == [1, 2, 3, 4, 5, 6, 7, 10]
    by_id = churn.labelled_items(items, products, labels, item_key="id")
    assert sorted(r["id"] for r in by_id.collect()) == [1, 2, 3, 4]


def test_item_rates(spark):
    items, products = items_g1(spark), products_g1(spark)
    labels = churn.buyer_labels(items)
    counts = churn.labelled_item_counts(items, products, labels)
    cols = ("number_all", "number_churn", "churn_perc")
    assert rows(churn.item_churn_rate(counts, "category"), "category", *cols) == [
        ("Coats", 3, 3, 1.0), ("Tops", 3, 1, 0.33)]
    assert rows(churn.item_churn_rate(counts, "brand"), "brand", *cols) == [
        ("b1", 4, 1, 0.25), ("b2", 2, 2, 1.0)]
    assert rows(churn.item_churn_rate(counts, "price_group"), "price_group", *cols) == [
        ("0-100$", 3, 1, 0.33), ("101-300$", 2, 1, 0.5), ("301-700$", 1, 1, 1.0),
        ("701-1000$", 2, 2, 1.0)]
    by_id = churn.labelled_item_counts(items, products, labels, item_key="id")
    assert rows(churn.item_churn_rate(by_id, "category"), "category", *cols) == [
        ("Coats", 2, 1, 0.5), ("Tops", 2, 1, 0.5)]


def test_frequencies(spark):
    items, products = items_g1(spark), products_g1(spark)
    counts = churn.labelled_item_counts(items, products, churn.buyer_labels(items))
    freq = churn.product_frequency(counts)
    assert rows(freq, "product_name", "frequency") == sorted(
        [("tee", 3), ("parka", 2), ("anorak", 1), ("sock", 1), (None, 1)], key=_key)
    hist = churn.frequency_histogram(freq)
    assert rows(hist, "frequency", "n_product") == [(1, 2), (2, 1), (3, 1)]


def test_rate_rounding_is_half_up(spark):
    from shoplytics.functions.expressions import fraction_half_up, percent_half_up
    df = spark.createDataFrame([(57, 200), (29, 200), (23, 160), (1, 3), (2, 3)], "n long, d long")
    got = df.select(fraction_half_up(F.col("n"), F.col("d")).alias("f"),
                    percent_half_up(F.col("n"), F.col("d")).alias("p")).collect()
    assert [r["f"] for r in got] == [0.29, 0.15, 0.14, 0.33, 0.67]
    assert got[2]["p"] == 14.38


def test_threshold_sweep_and_snapshots(spark):
    items = items_g1(spark)
    sweep = churn.churn_threshold_sweep(churn.last_purchase(items))
    churned = [r["number_churn"] for r in sweep.orderBy("threshold").collect()]
    assert churned == sorted(churned, reverse=True)
    snaps = churn.monthly_churn_snapshots(items).orderBy("month").collect()
    assert len(snaps) == 12
    december = snaps[-1]
    assert (december["number_all"], december["number_churn"]) == (4, 2)


def test_repeat_purchase_intervals_across_ranges(spark):
    """Orders split over many small ranges give the same gaps as a per-buyer window."""
    from datetime import datetime, timedelta
    from pyspark.sql import Window
    from shoplytics.functions.expressions import whole_days
    from shoplytics.operators import churn
    base = datetime(2023, 1, 1)
    rows = []
    for k in range(40):  # a hot buyer with many orders
        rows.append((1, 100 + k, "Complete", base + timedelta(days=(k * 7) % 300, hours=k)))
    rows += [
        (2, 200, "Complete", datetime(2023, 3, 1)),
        (2, 200, "Shipped", datetime(2023, 3, 1, 0, 1)),   # same order, later item
        (2, 201, "Complete", datetime(2023, 3, 1)),        # tie in time, other order
        (2, None, "Complete", datetime(2023, 5, 2)),       # NULL order id is one order
        (2, 202, "Returned", datetime(2023, 6, 1)),        # not valid
        (3, 300, "Complete", datetime(2023, 8, 8)),        # single order
        (None, 400, "Complete", datetime(2023, 8, 8)),
    ]
    items = spark.createDataFrame(
        rows, "user_id long, order_id long, status string, created_at timestamp_ntz")
    got = {r["user_id"]: (r["orders"], r["median_gap_days"])
           for r in churn.repeat_purchase_intervals(items).collect()}
    orders = (churn.valid_purchases(items).filter(F.col("user_id").isNotNull())
              .groupBy("user_id", "order_id").agg(F.min("created_at").alias("t")))
    w = Window.partitionBy("user_id").orderBy("t", F.col("order_id").asc_nulls_first())
    brute = (orders.withColumn("gap", whole_days(F.lag("t").over(w), F.col("t")))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                     F.percentile("gap", 0.5).alias("m")))
    want = {r["user_id"]: (r["orders"], r["m"]) for r in brute.collect()}
    assert got == want
    assert got[3] == (1, None)
    assert got[2] == (3, 31.0)  # gaps of 0 and 62 days
