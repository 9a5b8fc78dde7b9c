"""Input audits of the order item, product and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import quality
from shoplytics.sources import schemas, tables


def null_order_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item rows with a NULL id."""
    return quality.null_keys(tables.order_items(spark, data_dir))


def duplicate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items repeating a business key, after the first, with ``stt``."""
    return quality.duplicate_rows(tables.order_items(spark, data_dir),
                                  schemas.ORDER_ITEM_BUSINESS_KEY)


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products repeating (id, cost, category, name), after the first."""
    return quality.duplicate_rows(tables.products(spark, data_dir), schemas.PRODUCT_AUDIT_KEY)


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users repeating an id, after the first."""
    return quality.duplicate_rows(tables.users(spark, data_dir), ["id"])


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated ids of the three keyed tables."""
    return quality.key_violations({
        "order_item": tables.order_items(spark, data_dir),
        "products": tables.products(spark, data_dir),
        "users": tables.users(spark, data_dir),
    })


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items whose product or user is missing."""
    return quality.orphan_order_items(tables.order_items(spark, data_dir),
                                      tables.products(spark, data_dir),
                                      tables.users(spark, data_dir))
