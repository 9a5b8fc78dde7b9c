"""Import, audit and clean the all-text sales export.

Retyping rules: text columns lose leading and trailing spaces (U+0020 only)
except ``state``, which is kept exactly as exported; numbers and the order
date are parsed after removing leading and trailing spaces and tabs.
``ordernumber`` is a 32-bit integer; ``quantityordered``, ``priceeach``,
``orderlinenumber``, ``sales`` and ``msrp`` are decimals with at most four
fraction digits; ``orderdate`` is ``M/d/yyyy H:mm`` text whose date is kept.
A row with any non-NULL value that does not parse (the empty string included)
is quarantined instead of failing the whole import.

Cleaning removes rows whose quantity lies strictly outside the Tukey fences
``Q1 - k*IQR .. Q3 + k*IQR`` (continuous quartiles over all typed rows, NULL
ignored, computed once before anything is removed), then keeps the rows with
all six required fields present. Repeated lines are reported, never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.expressions import all_not_null, any_null, strip_blanks
from shoplytics.operators import quality
from shoplytics.sources.schemas import SALES_COLUMNS, SALES_REQUIRED

DATE_FORMAT = "M/d/yyyy H:mm"
DECIMAL_TYPE = "decimal(18,4)"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})\z"

# Parsed columns, in the order a failure is reported.
PARSED_ORDER = ["ordernumber", "quantityordered", "priceeach", "orderlinenumber",
                "sales", "orderdate", "msrp"]
UNTRIMMED = {"state"}


def _parse(name: str, raw: Column) -> Column:
    text = strip_blanks(raw)
    if name == "ordernumber":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    if name == "orderdate":
        return F.try_to_date(text, DATE_FORMAT)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(DECIMAL_TYPE))


def annotate(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``_bad_column`` / ``_bad_value`` of the first failure.

    Keeps the raw ``ordernumber`` and ``customername`` texts as
    ``_raw_ordernumber`` and ``_raw_customername`` for the quarantine. Each
    value is parsed once: the parsed columns are projected first and the
    failure flags refer to them (Catalyst keeps the two projections apart
    rather than repeat a non-trivial parse).
    """
    parsed = raw.select(
        *[F.col(c).alias(f"_raw_{c}") for c in PARSED_ORDER + ["customername"]],
        *[(_parse(c, F.col(c)) if c in PARSED_ORDER
           else F.col(c) if c in UNTRIMMED else F.trim(F.col(c))).alias(c)
          for c in SALES_COLUMNS])
    bad_column = None
    bad_value = None
    for c in PARSED_ORDER:
        failed = F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()
        bad_column = F.when(failed, F.lit(c)) if bad_column is None else bad_column.when(failed, F.lit(c))
        bad_value = (F.when(failed, F.col(f"_raw_{c}")) if bad_value is None
                     else bad_value.when(failed, F.col(f"_raw_{c}")))
    return parsed.select(*SALES_COLUMNS, bad_column.alias("_bad_column"),
                         bad_value.alias("_bad_value"),
                         F.col("_raw_ordernumber"), F.col("_raw_customername"))


def typed_rows(annotated: DataFrame) -> DataFrame:
    """The rows of :func:`annotate` that parse, in export column order."""
    return annotated.filter(F.col("_bad_column").isNull()).select(*SALES_COLUMNS)


def error_rows(annotated: DataFrame) -> DataFrame:
    """``ordernumber_text, customername, column, raw_value`` per row that doesn't parse."""
    return (annotated.filter(F.col("_bad_column").isNotNull())
            .select(F.col("_raw_ordernumber").alias("ordernumber_text"),
                    F.col("_raw_customername").alias("customername"),
                    F.col("_bad_column").alias("column"),
                    F.col("_bad_value").alias("raw_value")))


def typed_sales(raw: DataFrame) -> DataFrame:
    """The rows that parse, retyped, in export column order."""
    return typed_rows(annotate(raw))


def parse_errors(raw: DataFrame) -> DataFrame:
    """Quarantine: ``ordernumber_text, customername, column, raw_value`` per bad row."""
    return error_rows(annotate(raw))


def incomplete_rows(sales: DataFrame, required=SALES_REQUIRED) -> DataFrame:
    """Rows missing any required field."""
    return sales.filter(any_null(required))


def duplicate_sales(sales: DataFrame, required=SALES_REQUIRED) -> DataFrame:
    """Rows repeating the required fields, each after the first, with ``stt``."""
    return quality.duplicate_rows(sales, list(required))


def iqr_fences(sales: DataFrame, col: str = "quantityordered", k: float = 1.5) -> DataFrame:
    """One row ``q1, q3, iqr, lower, upper`` from exact continuous quartiles.

    Spark's exact ``percentile`` keeps one counter per distinct value, which
    suits order quantities (few distinct values at any table size).
    """
    qs = sales.agg(F.percentile(F.col(col).cast("double"), [0.25, 0.75]).alias("_q"))
    return _fences_from_quartiles(qs, k)


def approx_iqr_fences(sales: DataFrame, col: str = "quantityordered", k: float = 1.5,
                      accuracy: int = 10000) -> DataFrame:
    """Fences from approximate quartiles in one bounded-memory pass.

    ``percentile_approx`` returns values present in the data whose rank is
    within ``N / accuracy`` of the exact rank.
    """
    qs = sales.agg(F.percentile_approx(F.col(col), [0.25, 0.75], accuracy).alias("_q"))
    return _fences_from_quartiles(qs, k)


def _fences_from_quartiles(qs: DataFrame, k: float) -> DataFrame:
    q1 = F.col("_q")[0].cast("double")
    q3 = F.col("_q")[1].cast("double")
    out = qs.select(q1.alias("q1"), q3.alias("q3"))
    out = out.withColumn("iqr", F.col("q3") - F.col("q1"))
    return out.select("q1", "q3", "iqr",
                      (F.col("q1") - F.lit(k) * F.col("iqr")).alias("lower"),
                      (F.col("q3") + F.lit(k) * F.col("iqr")).alias("upper"))


def outlier_condition(col: str, fences: DataFrame) -> Column:
    """True strictly outside the fences; NULL quantities are never outliers."""
    lower = fences.select("lower").scalar()
    upper = fences.select("upper").scalar()
    q = F.col(col).cast("double")
    return F.coalesce((q < lower) | (q > upper), F.lit(False))


def iqr_outliers(sales: DataFrame, col: str = "quantityordered", k: float = 1.5,
                 fences: DataFrame | None = None) -> DataFrame:
    """The quantity of every row strictly outside the fences, repeats included."""
    fences = fences if fences is not None else iqr_fences(sales, col, k)
    return sales.filter(outlier_condition(col, fences)).select(col)


def remove_outliers(sales: DataFrame, col: str = "quantityordered", k: float = 1.5,
                    fences: DataFrame | None = None) -> DataFrame:
    """The input without outlier rows; rows with a NULL quantity stay."""
    fences = fences if fences is not None else iqr_fences(sales, col, k)
    return sales.filter(~outlier_condition(col, fences))


def clean_sales(sales: DataFrame, col: str = "quantityordered", k: float = 1.5,
                required=SALES_REQUIRED) -> DataFrame:
    """Outliers removed (fences over all rows), then complete rows only."""
    return remove_outliers(sales, col, k).filter(all_not_null(required))


def quality_report(raw: DataFrame, k: float = 1.5) -> DataFrame:
    """One-row counts of the import and cleaning steps."""
    annotated = annotate(raw)
    typed = annotated.filter(F.col("_bad_column").isNull()).select(*SALES_COLUMNS)
    fences = iqr_fences(typed, k=k)
    is_typed = F.col("_bad_column").isNull()
    outlier = outlier_condition("quantityordered", fences)
    complete = all_not_null(SALES_REQUIRED)
    duplicates = duplicate_sales(typed).agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = annotated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~is_typed).alias("quarantined_rows"),
        F.count_if(is_typed).alias("typed_rows"),
        F.count_if(is_typed & ~complete).alias("incomplete_rows"),
        F.count_if(is_typed & outlier).alias("outlier_rows"),
        F.count_if(is_typed & ~outlier & complete).alias("clean_rows"))
    return counts.select(
        *[F.col(c).cast("bigint") for c in
          ["raw_rows", "quarantined_rows", "typed_rows", "incomplete_rows"]],
        duplicates.cast("bigint").alias("duplicate_rows"),
        F.col("outlier_rows").cast("bigint"), F.col("clean_rows").cast("bigint"))
