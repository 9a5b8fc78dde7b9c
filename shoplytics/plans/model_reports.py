"""Model jobs over a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import churn, models, rfm, sales
from shoplytics.plans.jobs import _save
from shoplytics.sources import tables

log = logging.getLogger(__name__)


def rfm_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """K-means clusters of customers over standardised RFM values.

    The metrics are stored first, so each k-means iteration reads a small
    table instead of re-running the sales cleaning.
    """
    clean = sales.clean_sales(sales.typed_sales(tables.sales_raw(spark, data_dir)))
    metrics = _save(spark, rfm.rfm_metrics(clean), data_dir, "rfm_cluster_input")
    return models.rfm_clusters(metrics, k=k)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every 2023 buyer from a logistic regression over what was known 90 days before.

    The feature table is stored first so training iterations read it instead
    of recomputing the joins.
    """
    items = tables.order_items(spark, data_dir)
    labels = churn.buyer_labels(items)
    features = _save(spark, models.buyer_features(items, tables.users(spark, data_dir), labels),
                     data_dir, "churn_features")
    scores, auc = models.churn_model(features)
    log.info("churn model held-out AUC %.3f", auc)
    return scores
