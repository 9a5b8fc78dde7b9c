"""Command line runner: ``python -m shoplytics REPORT DATA_DIR [--rows N] [--end DATE] ...``.

Runs one report or job of the catalog below over a folder of Parquet or CSV
input tables and prints the first rows. ``python -m shoplytics --list`` lists them.
"""

from __future__ import annotations

import argparse
import sys

from shoplytics.plans import (
    audits, churn_reports, cohort_reports, customer_reports, jobs, model_reports, rfm_reports, sales_reports,
    stream_reports,
)

REPORTS = {
    "active_customers": jobs.active_customers,
    "last_purchase": churn_reports.last_purchase,
    "churn_labels": churn_reports.churn_labels,
    "labelled_customers": churn_reports.labelled_customers,
    "top_churn_countries": churn_reports.top_churn_countries,
    "churn_by_gender": churn_reports.churn_by_gender,
    "churn_by_age_group": churn_reports.churn_by_age_group,
    "churn_by_traffic_source": churn_reports.churn_by_traffic_source,
    "churn_by_country_rate": churn_reports.churn_by_country_rate,
    "labelled_items": churn_reports.labelled_items,
    "labelled_items_by_item_id": churn_reports.labelled_items_by_item_id,
    "churn_by_category": churn_reports.churn_by_category,
    "churn_by_category_lowest": churn_reports.churn_by_category_lowest,
    "churn_by_brand": churn_reports.churn_by_brand,
    "churn_by_brand_lowest": churn_reports.churn_by_brand_lowest,
    "approx_churn_by_brand": churn_reports.approx_churn_by_brand,
    "churn_by_price_group": churn_reports.churn_by_price_group,
    "churn_by_distribution_center": churn_reports.churn_by_distribution_center,
    "churn_by_department": churn_reports.churn_by_department,
    "churn_by_product": churn_reports.churn_by_product,
    "brand_churn_histogram": churn_reports.brand_churn_histogram,
    "product_churn_histogram": churn_reports.product_churn_histogram,
    "product_frequency": churn_reports.product_frequency,
    "frequency_histogram": churn_reports.frequency_histogram,
    "churn_threshold_sweep": churn_reports.churn_threshold_sweep,
    "repeat_purchase_interval": churn_reports.repeat_purchase_interval,
    "monthly_churn_snapshots": churn_reports.monthly_churn_snapshots,
    "churn_analysis": jobs.churn_analysis,
    "churn_dimension_rates": churn_reports.churn_dimension_rates,
    "null_order_item_ids": audits.null_order_item_ids,
    "duplicate_order_items": audits.duplicate_order_items,
    "duplicate_products": audits.duplicate_products,
    "duplicate_users": audits.duplicate_users,
    "key_violations": audits.key_violations,
    "orphan_order_items": audits.orphan_order_items,
    "ingest_order_items": jobs.ingest_order_items,
    "ingest_products": jobs.ingest_products,
    "ingest_users": jobs.ingest_users,
    "dedupe_order_items": jobs.dedupe_order_items,
    "partitioned_order_items": jobs.partitioned_order_items,
    "merge_order_items": jobs.merge_order_items,
    "ingest_sales": jobs.ingest_sales,
    "sales_parse_errors": sales_reports.sales_parse_errors,
    "incomplete_sales": sales_reports.incomplete_sales,
    "duplicate_sales": sales_reports.duplicate_sales,
    "quantity_iqr_fences": sales_reports.quantity_iqr_fences,
    "approx_quantity_fences": sales_reports.approx_quantity_fences,
    "quantity_outliers": sales_reports.quantity_outliers,
    "remove_quantity_outliers": jobs.remove_quantity_outliers,
    "clean_sales": jobs.clean_sales,
    "sales_quality_report": sales_reports.sales_quality_report,
    "first_purchases": cohort_reports.first_purchases,
    "cohort_index": cohort_reports.cohort_index,
    "cohort_activity": cohort_reports.cohort_activity,
    "cohort_matrix": cohort_reports.cohort_matrix,
    "cohort_retention": jobs.cohort_retention,
    "cohort_revenue_matrix": cohort_reports.cohort_revenue_matrix,
    "cohort_revenue_retention": cohort_reports.cohort_revenue_retention,
    "customer_lifetime_value": cohort_reports.customer_lifetime_value,
    "cohort_retention_by_country": cohort_reports.cohort_retention_by_country,
    "approx_cohort_customers": cohort_reports.approx_cohort_customers,
    "load_segment_lookup": rfm_reports.load_segment_lookup,
    "rfm_metrics": rfm_reports.rfm_metrics,
    "rfm_scores": rfm_reports.rfm_scores,
    "approx_rfm_scores": rfm_reports.approx_rfm_scores,
    "rfm_codes": rfm_reports.rfm_codes,
    "rfm_segments": rfm_reports.rfm_segments,
    "segment_counts": rfm_reports.segment_counts,
    "segment_profile": rfm_reports.segment_profile,
    "unmatched_rfm_codes": rfm_reports.unmatched_rfm_codes,
    "rfm_segmentation": jobs.rfm_segmentation,
    "shop_rfm_segments": rfm_reports.shop_rfm_segments,
    "approx_product_frequency": churn_reports.approx_product_frequency,
    "rfm_clusters": model_reports.rfm_clusters,
    "churn_model": model_reports.churn_model,
    "second_purchase_curve": customer_reports.second_purchase_curve,
    "customer_flow_by_month": customer_reports.customer_flow_by_month,
    "categories_bought_together": customer_reports.categories_bought_together,
    "brands_bought_together": customer_reports.brands_bought_together,
    "future_spend_forecast": customer_reports.future_spend_forecast,
    "churn_dimension_significance": customer_reports.churn_dimension_significance,
    "win_back_list": customer_reports.win_back_list,
    "import_shop": jobs.import_shop,
    "stored_customers": jobs.stored_customers,
    "churn_analysis_by_year": jobs.churn_analysis_by_year,
    "cohort_retention_full_history": jobs.cohort_retention_full_history,
    "rfm_segment_migration": rfm_reports.rfm_segment_migration,
    "first_order_effects": customer_reports.first_order_effects,
    "win_back_test_groups": customer_reports.win_back_test_groups,
    "sales_customers": sales_reports.sales_customers,
    "overdue_sales_customers": sales_reports.overdue_sales_customers,
    "repair_sales": sales_reports.repair_sales,
    "returns_analysis": sales_reports.returns_analysis,
    "monthly_sales_report": sales_reports.monthly_sales_report,
    "streaming_last_purchase": stream_reports.streaming_last_purchase,
    "streaming_dedup_order_items": stream_reports.streaming_dedup_order_items,
    "streaming_cohort_activity": stream_reports.streaming_cohort_activity,
    "streaming_sales_ingest": stream_reports.streaming_sales_ingest,
    "streaming_rfm_metrics": stream_reports.streaming_rfm_metrics,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shoplytics", description=__doc__)
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    given = parser.add_argument_group("settings of churn, cohort and RFM reports")
    given.add_argument("--start", help="first time of the period analysed")
    given.add_argument("--end", help="last time of the period analysed")
    given.add_argument("--as-of", help="time or date that idleness and recency are measured at")
    given.add_argument("--days", type=int, help="idle days above which a buyer has churned")
    given.add_argument("--thresholds", type=int, nargs="+", help="idle days to compare")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(REPORTS)))
        return 0
    from shoplytics.session import build_session
    spark = build_session()
    settings = {k: v for k in ("start", "end", "as_of", "days", "thresholds")
                if (v := getattr(args, k)) is not None}
    df = REPORTS[args.report](spark, args.data_dir, **settings)
    df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
