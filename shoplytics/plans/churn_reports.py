"""Churn reports over an order-item / product / user folder.

The defaults analyse the calendar year 2023: purchases from
2023-01-01 00:00:00 to 2023-12-31 00:00:00 inclusive, Cancelled and Returned
items excluded, idleness measured at 2023-12-31 00:00:00, churn after more
than 90 whole idle days. Reports take another ``period``: ``start``, ``end``,
``as_of`` and ``days``, as ``churn.buyer_labels`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import churn
from shoplytics.sources import tables
from shoplytics.sources.store import materialise


def _labels(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    return churn.buyer_labels(tables.order_items(spark, data_dir), **period)


def _labelled_customers(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    return churn.labelled_customers(tables.users(spark, data_dir), _labels(spark, data_dir, **period))


def _item_counts(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    return churn.labelled_item_counts(tables.order_items(spark, data_dir),
                                      tables.products(spark, data_dir),
                                      materialise(_labels(spark, data_dir, **period)))


def last_purchase(spark: SparkSession, data_dir: str, start=churn.START, end=churn.END,
                  as_of=None) -> DataFrame:
    """Latest valid purchase of the period and whole idle days per buyer."""
    return churn.last_purchase(tables.order_items(spark, data_dir), start, end, as_of)


def churn_labels(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Churn / normal label of every 2023 buyer."""
    return _labels(spark, data_dir, **period)


def labelled_customers(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Customers rows with their churn label."""
    return _labelled_customers(spark, data_dir, **period)


def top_churn_countries(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Ten countries with the most churned customer rows."""
    return churn.top_churn_countries(_labelled_customers(spark, data_dir, **period))


def churn_by_gender(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Customer churn rate by gender."""
    return churn.churn_rate(_labelled_customers(spark, data_dir, **period), "gender")


def churn_by_age_group(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Customer churn rate by age band."""
    return churn.churn_rate(churn.with_age_group(_labelled_customers(spark, data_dir, **period)),
                            "age_group")


def churn_by_traffic_source(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Customer churn rate by acquisition channel."""
    return churn.churn_rate(_labelled_customers(spark, data_dir, **period), "traffic_source")


def churn_by_country_rate(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Customer churn rate by country."""
    return churn.churn_rate(_labelled_customers(spark, data_dir, **period), "country")


def labelled_items(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Every order item of a labelled buyer with label and product attributes."""
    return churn.labelled_items(tables.order_items(spark, data_dir),
                                tables.products(spark, data_dir),
                                materialise(_labels(spark, data_dir, **period)))


def labelled_items_by_item_id(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Items labelled by matching the label's user id against the item id."""
    return churn.labelled_items(tables.order_items(spark, data_dir),
                                tables.products(spark, data_dir),
                                materialise(_labels(spark, data_dir, **period)), item_key="id")


def churn_by_category(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Ten categories with the highest item churn rate."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "category", limit=10)


def churn_by_category_lowest(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Ten categories with the lowest non-zero item churn rate."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "category",
                                 ascending=True, limit=10)


def churn_by_brand(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Item churn rate of every brand, highest first."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "brand")


def approx_churn_by_brand(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Brand churn rates for a quick check before the full churn job.

    Stores no tables. The counts are exact: an estimate good to two percent for
    brands of a thousand items would have to look at nearly every item too.
    """
    return churn_by_brand(spark, data_dir, **period)


def churn_by_brand_lowest(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Item churn rate of every brand, lowest first."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "brand", ascending=True)


def churn_by_distribution_center(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Item churn rate by the distribution centre that ships the product.

    Shows whether buyers served from some centres churn more often; the ten
    centres have no table of their own, so they are reported by id.
    """
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "distribution_center_id")


def repeat_purchase_interval(spark: SparkSession, data_dir: str, start=churn.START,
                             end=churn.END) -> DataFrame:
    """Per 2023 buyer: valid orders and the median whole days between them."""
    return churn.repeat_purchase_intervals(tables.order_items(spark, data_dir), start, end)


def churn_by_price_group(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Item churn rate by sale price band."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "price_group")


def churn_by_department(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Item churn rate by product department."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "department")


def churn_by_product(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Item churn rate by product name (products sharing a name merge)."""
    return churn.item_churn_rate(_item_counts(spark, data_dir, **period), "product_name")


def brand_churn_histogram(spark: SparkSession, data_dir: str, more_than: int = 50, **period) -> DataFrame:
    """Brands per rounded churn rate, for rates shared by more than 50 brands."""
    rates = churn.item_churn_rate(_item_counts(spark, data_dir, **period), "brand")
    return churn.rate_histogram(rates, "brand", "number_of_brand", more_than=more_than)


def product_churn_histogram(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Product names per rounded churn rate."""
    rates = churn.item_churn_rate(_item_counts(spark, data_dir, **period), "product_name")
    return churn.rate_histogram(rates, "product_name", "no_product_name")


def product_frequency(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Labelled items per product name."""
    return churn.product_frequency(_item_counts(spark, data_dir, **period))


def frequency_histogram(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Product names per item frequency."""
    return churn.frequency_histogram(churn.product_frequency(_item_counts(spark, data_dir, **period)))


def churn_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=churn.THRESHOLDS,
                          start=churn.START, end=churn.END, as_of=None) -> DataFrame:
    """Share of buyers counted as churned for several idle-day thresholds."""
    return churn.churn_threshold_sweep(last_purchase(spark, data_dir, start, end, as_of), thresholds)


def monthly_churn_snapshots(spark: SparkSession, data_dir: str, year: int = 2023,
                            days: int = churn.CHURN_DAYS) -> DataFrame:
    """Churn rate as of each month end of a year."""
    return churn.monthly_churn_snapshots(tables.order_items(spark, data_dir), year, days)


def churn_dimension_rates(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """All seven churn breakdowns as ``dimension, value, ...`` rows (not stored)."""
    customers = churn.with_age_group(_labelled_customers(spark, data_dir, **period))
    customer_rates = churn.multi_dimension_rates(
        customers, ["gender", "age_group", "traffic_source"])
    item_rates = churn.multi_dimension_rates(
        _item_counts(spark, data_dir, **period), ["category", "brand", "product_name", "price_group"],
        weight="n")
    return customer_rates.unionByName(item_rates)


def approx_product_frequency(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Frequently sold product names (share >= 0.1 %) with bounded-memory counts."""
    from shoplytics.operators import sketches
    rows = labelled_items(spark, data_dir, **period).select("product_name")
    return sketches.heavy_hitters(rows, "product_name", support=0.001, error=0.00025)
