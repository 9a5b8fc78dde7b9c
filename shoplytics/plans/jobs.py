"""Jobs that store tables: ingestion, cleaning and the whole analyses.

Each job writes its tables under the shared folder, each run to folders of its
own, and returns its main table. What a job stopped part-way has left is read by
no other run. Intermediate tables that feed several reports (labels, item counts,
clean sales) are stored once and read back, which also cuts the lineage that
a lost executor would otherwise have to recompute.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.expressions import month_label
from shoplytics.operators import churn, cohorts, quality, rfm, sales, upsert
from shoplytics.plans.storage import table_root
from shoplytics.sources import parts, schemas, store, tables

_BY_MONTH = T.StructType(list(schemas.ORDER_ITEM.fields)).add("purchase_month", "string").add("version", "long")


def _save(spark: SparkSession, df: DataFrame, data_dir: str, table: str,
          partition_by: list[str] | None = None) -> DataFrame:
    return store.save(df, table_root(spark, data_dir, table), partition_by)


def _save_all(spark: SparkSession, frames: dict[str, DataFrame], data_dir: str,
              workers: int = 4) -> dict[str, DataFrame]:
    """Store several independent tables, submitting their Spark jobs in parallel.

    Small report tables each leave most of the cluster idle; running their
    jobs side by side fills it.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(_save, spark, df, data_dir, name)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


# ----------------------------------------------------------------- ingestion

def _ingest(spark: SparkSession, data_dir: str, name: str, repeats: str, find_repeats: Callable[[DataFrame], DataFrame],
            key: list[str]) -> DataFrame:
    """The typed table, stored once; its audits read only the columns they need of what is stored.

    The keys found by ``find_repeats`` are stored as ``repeats``. Spark then knows
    how few they are and looks up their rows without shuffling the table.
    """
    typed = _save(spark, tables.checked_table(spark, data_dir, name), data_dir, name)
    repeated = _save(spark, find_repeats(typed), data_dir, f"{name}_{repeats}")
    _save(spark, quality.duplicate_rows(typed, key, repeated=repeated), data_dir, f"{name}_duplicate_keys")
    return typed


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order item table; NULL ids and repeated business keys reported."""
    key = schemas.ORDER_ITEM_BUSINESS_KEY
    typed = _ingest(spark, data_dir, "order_item", "repeated_keys", lambda d: quality.repeated_keys(d, key), key)
    _save(spark, quality.null_keys(typed), data_dir, "order_item_null_ids")
    return typed


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product table; NULL and repeated ids reported."""
    return _ingest(spark, data_dir, "products", "key_violations", quality.key_counts, schemas.PRODUCT_AUDIT_KEY)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user table; NULL and repeated ids reported."""
    return _ingest(spark, data_dir, "users", "key_violations", quality.key_counts, ["id"])


def import_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import order items, products and users, such as CSV exports, into typed tables.

    Returns the users. Every file must fit the declared columns and types.
    """
    ingest_order_items(spark, data_dir)
    ingest_products(spark, data_dir)
    return ingest_users(spark, data_dir)


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales table; unparseable rows go to the quarantine.

    The export is parsed once, into a table with a partition for either kind.
    """
    rejected = F.col("_bad_column").isNotNull()
    parsed = _save(spark, sales.annotate(tables.sales_raw(spark, data_dir)).withColumn("rejected", rejected),
                   data_dir, "sales", partition_by=["rejected"])
    return sales.typed_rows(parsed.filter(~F.col("rejected")))


# ------------------------------------------------------------------ cleaning

def remove_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales table rewritten without quantity outliers (NULL quantities kept)."""
    typed = ingest_sales(spark, data_dir)
    return _save(spark, sales.remove_outliers(typed), data_dir, "sales_without_outliers")


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales table: no quantity outliers, all required fields present."""
    typed = ingest_sales(spark, data_dir)
    return _save(spark, sales.clean_sales(typed), data_dir, "sales_clean")


def dedupe_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item table with exact re-sent copies removed."""
    items = tables.order_items(spark, data_dir)
    return _save(spark, quality.distinct_rows(items), data_dir, "order_item_distinct")


# ------------------------------------------------------------------- churn

def active_customers(spark: SparkSession, data_dir: str, start=churn.START, end=churn.END) -> DataFrame:
    """Stored customers table: users with a valid purchase in the period."""
    customers = churn.active_customers(tables.users(spark, data_dir),
                                       tables.order_items(spark, data_dir), start, end)
    return _save(spark, customers, data_dir, "customers")


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table as the last complete run of a job has stored it."""
    return store.current(spark, table_root(spark, data_dir, "customers"), schemas.USERS)


CUSTOMER_DIMENSIONS = ["gender", "age_group", "traffic_source"]
ITEM_DIMENSIONS = ["category", "brand", "product_name", "price_group"]


def churn_analysis(spark: SparkSession, data_dir: str, start=churn.START, end=churn.END,
                   as_of=None, days: int = churn.CHURN_DAYS) -> DataFrame:
    """Whole churn job.

    Audits the three inputs, stores the customers of the period, the buyer labels and
    the pre-counted labelled items, stores the churn rates in one partition per
    dimension and returns them as ``dimension, value, number_all,
    number_churn, churn_perc``.
    """
    items = tables.order_items(spark, data_dir)
    products = tables.products(spark, data_dir)
    users = tables.users(spark, data_dir)
    stored = _save_all(spark, {
        "churn_audit_keys": quality.key_violations({"order_item": items, "products": products,
                                                     "users": users}),
        "churn_audit_item_duplicates": quality.duplicate_rows(items,
                                                              schemas.ORDER_ITEM_BUSINESS_KEY),
        "customers": churn.active_customers(users, items, start, end),
        "churn_labels": churn.buyer_labels(items, start, end, as_of, days),
    }, data_dir)
    labels = stored["churn_labels"]
    customers = churn.with_age_group(churn.labelled_customers(users, labels))
    counts = _save(spark, churn.labelled_item_counts(items, products, labels),
                   data_dir, "labelled_item_counts")
    rates = churn.multi_dimension_rates(customers, CUSTOMER_DIMENSIONS).unionByName(
        churn.multi_dimension_rates(counts, ITEM_DIMENSIONS, weight="n"))
    return _save(spark, rates, data_dir, "churn_rates", partition_by=["dimension"])


def churn_analysis_by_year(spark: SparkSession, data_dir: str, start=None, end=None,
                           days: int = churn.CHURN_DAYS) -> DataFrame:
    """The churn rates of :func:`churn_analysis` for every year of the history, stored by year."""
    items = tables.order_items(spark, data_dir)
    year = ("year",)
    labels = _save(spark, churn.yearly_labels(items, start, end, days), data_dir, "churn_labels_by_year")
    customers = churn.with_age_group(churn.labelled_customers(tables.users(spark, data_dir), labels, year))
    counts = churn.labelled_item_counts(items, tables.products(spark, data_dir), labels, keys=year)
    rates = churn.multi_dimension_rates(customers, CUSTOMER_DIMENSIONS, keys=year).unionByName(
        churn.multi_dimension_rates(counts, ITEM_DIMENSIONS, weight="n", keys=year))
    return _save(spark, rates, data_dir, "churn_rates_by_year")


# ------------------------------------------------------------------- cohorts

def cohort_retention(spark: SparkSession, data_dir: str, start=cohorts.START, end=cohorts.END) -> DataFrame:
    """Whole cohort job: stores the buyer matrix and the retention table."""
    activity = cohorts.cohort_activity(tables.order_items(spark, data_dir), start, end)
    matrix = _save(spark, cohorts.cohort_matrix(activity), data_dir, "cohort_matrix")
    return _save(spark, cohorts.cohort_retention(matrix), data_dir, "cohort_retention").orderBy("cohort_date")


def cohort_retention_full_history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Stored buyers, revenue and retention of every monthly cohort in every later month."""
    return _save(spark, cohorts.full_history(tables.order_items(spark, data_dir), start, end), data_dir, "cohort_history")


# ----------------------------------------------------------------------- RFM

def rfm_segmentation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whole RFM job: import, clean, score in quintiles, assign segments."""
    lookup = rfm.validate_lookup(tables.segment_score(spark, data_dir))
    typed = ingest_sales(spark, data_dir)
    clean = _save(spark, sales.clean_sales(typed), data_dir, "sales_clean")
    metrics = _save(spark, rfm.rfm_metrics(clean, as_of), data_dir, "rfm_metrics")
    codes = rfm.rfm_codes(rfm.rfm_scores(metrics))
    segments = _save(spark, rfm.rfm_segments(codes, lookup), data_dir, "rfm_segments")
    _save(spark, rfm.segment_counts(segments), data_dir, "segment_counts")
    return segments


# ------------------------------------------------------- partitioned storage

def write_items_by_month(items: DataFrame, root: str) -> None:
    """Store items by purchase month; only the months present get a new version."""
    shaped = items.withColumns({"purchase_month": month_label(F.col("created_at")),
                                "version": F.lit(time.time_ns())})
    # a few files per month, however many tasks have read the items
    store.append(shaped.hint("rebalance", F.col("purchase_month")), root, ["purchase_month", "version"])


def read_items_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every month."""
    stored = spark.read.schema(_BY_MONTH).parquet(root)
    newest = stored.groupBy(F.col("purchase_month").alias("_month")).agg(F.max("version").alias("_newest"))
    return stored.join(newest, F.col("purchase_month").eqNullSafe(F.col("_month"))
                       & (F.col("version") == F.col("_newest")), "left_semi").drop("version")


def partitioned_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items stored by purchase month; returns ``purchase_month, n_items``."""
    root = table_root(spark, data_dir, "order_item_by_month")
    write_items_by_month(tables.order_items(spark, data_dir), root)
    stored = read_items_by_month(spark, root)
    return (stored.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("n_items"))
            .orderBy(F.col("purchase_month").asc_nulls_first()))


# ------------------------------------------------------------------- upserts

_FILES = "_file string, _delivered timestamp, _content string"
#: Runs after which the merge log is compacted.
RUNS = 8


def merge_deliveries(items: DataFrame, root: str, key: str = "id") -> DataFrame:
    """Upsert the files behind ``items`` that were not merged before; returns the target.

    Files whose path and time of writing are known are not read again. Of the
    others, a file that holds the same rows as an earlier one is a replay and
    changes nothing. Of rows that share a key, the one delivered last stays, of
    one delivery the largest. The target is a log that gets one row per key and
    run and is read as one row per key; it is compacted from time to time.
    """
    spark = items.sparkSession
    file = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_delivered")]
    known = parts.read(spark, f"{root}/files", _FILES)
    unread = [r["_file"] for r in items.select(*file).distinct().join(known, ["_file", "_delivered"], "left_anti").collect()]
    if unread:
        delivered = items.select(*file, *items.columns).filter(F.col("_metadata.file_path").isin(unread))
        rows_hash = F.sum(F.xxhash64(*items.columns).cast("decimal(38,0)"))
        contents = store.materialise(delivered.groupBy("_file", "_delivered").agg(
            F.concat_ws("-", F.count(F.lit(1)), rows_hash).alias("_content")))
        first = contents.join(known, "_content", "left_anti").groupBy("_content").agg(
            F.min(F.struct("_delivered", "_file")).alias("_f")).select("_f._file", "_content")
        new = delivered.join(F.broadcast(first), "_file").drop("_file")
        run = parts.fingerprint(contents)
        keyed, unkeyed = upsert.split_null_keys(new, key)
        copies = unkeyed.drop("_delivered").groupBy("_content", *items.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.add(copies, f"{root}/without_key", run)
        parts.add(upsert.one_row_per_key(keyed.drop("_content"), key), f"{root}/rows", run)
        parts.add(contents, f"{root}/files", run)
    schema = _with(items.schema, "_delivered timestamp")
    newest = lambda rows: upsert.one_row_per_key(rows, key)
    if len(parts.live_parts(spark, f"{root}/rows")) >= RUNS:
        parts.compact(spark, f"{root}/rows", schema, newest)
        parts.compact(spark, f"{root}/files", _FILES)
        parts.compact(spark, f"{root}/without_key", _quarantine(items.schema), DataFrame.distinct)
    return newest(parts.read(spark, f"{root}/rows", schema)).select(*items.columns)


def rows_without_key(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The quarantine of :func:`merge_deliveries`: every row without a key, repeats kept."""
    stored = parts.read(spark, f"{root}/without_key", _quarantine(schema))
    return stored.distinct().select(
        *schema.fieldNames(), F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")).drop("_copy")


def _quarantine(schema: T.StructType) -> T.StructType:
    """Rows of each delivered content with the number of their copies, so that a repeated run adds nothing."""
    return _with(schema, "_content string").add("_copies", "long")


def _with(schema: T.StructType, more: str) -> T.StructType:
    """The schema after further columns, which one_row_per_key compares first."""
    return T.StructType(T.StructType.fromDDL(more).fields + schema.fields)


def merge_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly delivered order item files into a target keyed by item id."""
    return merge_deliveries(tables.order_items(spark, data_dir), table_root(spark, data_dir, "order_item_keyed"))
