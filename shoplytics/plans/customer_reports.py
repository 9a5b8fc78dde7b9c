"""Reports on how buyers come, return and can be won back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import baskets, churn, forecast, lifecycle, significance
from shoplytics.plans.jobs import _save
from shoplytics.sources import tables

log = logging.getLogger(__name__)


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first-time buyers who have bought again after any number of days."""
    return lifecycle.second_purchase_curve(tables.order_items(spark, data_dir)).orderBy("day")


def customer_flow_by_month(spark: SparkSession, data_dir: str, days: int = churn.CHURN_DAYS) -> DataFrame:
    """New, reactivated, lapsed and active customers of every month."""
    return lifecycle.customer_flow_by_month(tables.order_items(spark, data_dir), days)


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs of the same order with their lift, for cross-selling."""
    return baskets.bought_together(tables.order_items(spark, data_dir), tables.products(spark, data_dir))


def brands_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand pairs of the same order with their lift, for joint promotions."""
    return baskets.bought_together(tables.order_items(spark, data_dir), tables.products(spark, data_dir), "brand")


def churn_dimension_significance(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Chi-square test of churn against gender, age band, channel and country."""
    labels = churn.buyer_labels(tables.order_items(spark, data_dir), **period)
    return significance.churn_dimension_significance(tables.users(spark, data_dir), labels)


def win_back_list(spark: SparkSession, data_dir: str, **period) -> DataFrame:
    """Stored campaign list of churned buyers with an email address."""
    people = lifecycle.win_back_list(tables.order_items(spark, data_dir), tables.products(spark, data_dir),
                                     tables.users(spark, data_dir), **period)
    return _save(spark, people, data_dir, "win_back_list")


def future_spend_forecast(spark: SparkSession, data_dir: str, as_of=churn.END, days: int = 90) -> DataFrame:
    """Forecast of each buyer's spending in the next days, beside what followed; stores the forecast's errors."""
    forecasts, errors = forecast.spend_forecast(tables.order_items(spark, data_dir), as_of, days)
    stored = _save(spark, errors, data_dir, "spend_forecast_errors").first()
    log.info("spend forecast: %s", stored.asDict())
    return forecasts


def first_order_effects(spark: SparkSession, data_dir: str, days: int = churn.CHURN_DAYS) -> DataFrame:
    """What in a buyer's first order goes with coming back: outcome, discount, categories."""
    return lifecycle.first_order_effects(tables.order_items(spark, data_dir), tables.products(spark, data_dir), days)


def win_back_test_groups(spark: SparkSession, data_dir: str, seed: int = 1, share: float = 0.1, **period) -> DataFrame:
    """Stored random groups of the win-back list: whom to contact and whom to leave out."""
    groups = lifecycle.campaign_groups(win_back_list(spark, data_dir, **period), seed, share)
    return _save(spark, groups, data_dir, "win_back_test_groups")
