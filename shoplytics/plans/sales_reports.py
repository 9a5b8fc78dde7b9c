"""Reports on the wholesaler's sales export and on what the shop sells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import results, sales, wholesale
from shoplytics.plans.jobs import _save
from shoplytics.sources import tables


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retyped sales rows (unparseable rows left out), not stored."""
    return sales.typed_sales(tables.sales_raw(spark, data_dir))


def sales_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that cannot be retyped, with the first offending column."""
    return sales.parse_errors(tables.sales_raw(spark, data_dir))


def incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows missing a required field."""
    return sales.incomplete_rows(typed_sales(spark, data_dir))


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows repeating the six required fields, after the first."""
    return sales.duplicate_sales(typed_sales(spark, data_dir))


def quantity_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of ordered quantity and the 1.5 IQR fences."""
    return sales.iqr_fences(typed_sales(spark, data_dir))


def approx_quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from approximate quartiles in one pass."""
    return sales.approx_iqr_fences(typed_sales(spark, data_dir))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities strictly outside the fences, one per offending row."""
    return sales.iqr_outliers(typed_sales(spark, data_dir))


def sales_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows without quantity outliers (not stored)."""
    return sales.remove_outliers(typed_sales(spark, data_dir))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of parse failures, gaps, repeats, outliers and clean rows."""
    return sales.quality_report(tables.sales_raw(spark, data_dir))


def sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customer table of the wholesaler, made from its order lines."""
    return _save(spark, wholesale.sales_customers(typed_sales(spark, data_dir)), data_dir, "sales_customers")


def overdue_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the wholesaler who have been silent for longer than ever before."""
    return wholesale.overdue_customers(typed_sales(spark, data_dir))


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored typed sales with gaps filled from the lines' other fields and lines."""
    return _save(spark, wholesale.repair_sales(typed_sales(spark, data_dir)), data_dir, "sales_repaired")


def returns_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the shop's goods come back or are cancelled, and what that costs."""
    return results.returns_analysis(tables.order_items(spark, data_dir), tables.products(spark, data_dir))


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored monthly figures of the shop and of each buyer country."""
    report = results.monthly_sales(tables.order_items(spark, data_dir), tables.products(spark, data_dir),
                                   tables.users(spark, data_dir))
    return _save(spark, report, data_dir, "monthly_sales")
