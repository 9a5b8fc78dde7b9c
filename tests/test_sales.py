"""Sales import rules and outlier cleaning on invented rows."""

from decimal import Decimal

import pytest

from shoplytics.operators import sales
from shoplytics.sources import schemas

# Made-up export lines; only the parsed columns and the customer vary.
def raw_rows(spark, rows):
    base = {c: "x" for c in schemas.SALES_COLUMNS}
    data = []
    for r in rows:
        row = dict(base)
        row.update(r)
        data.append(tuple(row[c] for c in schemas.SALES_COLUMNS))
    return spark.createDataFrame(data, schemas.SALES_RAW)


def good(**kw):
    row = {"ordernumber": " 10100\t", "quantityordered": "\t30 ", "priceeach": " 95.70",
           "orderlinenumber": "1", "sales": "2871.00", "orderdate": " 2/24/2003 0:00\t",
           "msrp": "95.00", "customername": "  Acme Co ", "state": "  NY ", "status": " Shipped"}
    row.update(kw)
    return row


def test_retyping_trims_and_parses(spark):
    df = sales.typed_sales(raw_rows(spark, [good()]))
    r = df.collect()[0]
    assert r["ordernumber"] == 10100
    assert r["quantityordered"] == Decimal("30.0000")
    assert str(r["orderdate"]) == "2003-02-24"
    assert r["customername"] == "Acme Co"
    assert r["state"] == "  NY "
    assert r["status"] == "Shipped"
    assert df.schema == schemas.SALES


@pytest.mark.parametrize("column,value", [
    ("ordernumber", "99999999999"), ("ordernumber", "1.5"), ("quantityordered", ""),
    ("quantityordered", "n/a"), ("quantityordered", "12.5.0"), ("priceeach", "1.23456"),
    ("orderdate", "13/45/2023 0:00"), ("msrp", "thirty"),
])
def test_bad_values_are_quarantined(spark, column, value):
    raw = raw_rows(spark, [good(**{column: value}), good()])
    assert sales.typed_sales(raw).count() == 1
    errors = sales.parse_errors(raw).collect()
    assert [(e["column"], e["raw_value"]) for e in errors] == [(column, value)]


def test_first_failing_column_is_reported(spark):
    raw = raw_rows(spark, [good(msrp="bad", quantityordered="bad", ordernumber=None)])
    assert [e["column"] for e in sales.parse_errors(raw).collect()] == ["quantityordered"]


def test_null_stays_null(spark):
    raw = raw_rows(spark, [good(quantityordered=None, sales=None)])
    r = sales.typed_sales(raw).collect()[0]
    assert r["quantityordered"] is None and r["sales"] is None


def quantities(spark, values):
    return raw_rows(spark, [good(quantityordered=None if v is None else str(v)) for v in values])


def test_fences_and_removal(spark):
    typed = sales.typed_sales(quantities(spark, [1, 2, 3, 4, 8, 100, None]))
    f = sales.iqr_fences(typed).collect()[0]
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (2.25, 7.0, -4.875, 14.125)
    outliers = [float(r["quantityordered"]) for r in sales.iqr_outliers(typed).collect()]
    assert outliers == [100.0]
    kept = sales.remove_outliers(typed)
    assert kept.count() + len(outliers) == typed.count()
    assert kept.filter("quantityordered is null").count() == 1
    assert sales.clean_sales(typed).filter("quantityordered is null").count() == 0


def test_value_on_fence_stays_and_fences_computed_once(spark):
    typed = sales.typed_sales(quantities(spark, [1, 2, 3, 4, 7]))
    assert sales.iqr_outliers(typed).count() == 0
    typed = sales.typed_sales(quantities(spark, [1, 2, 3, 4, 8]))
    assert [float(r["quantityordered"]) for r in sales.iqr_outliers(typed).collect()] == [8.0]


def test_duplicates_and_quality_report(spark):
    raw = raw_rows(spark, [good(), good(), good(customername="Other"), good(sales=None),
                           good(ordernumber="bad")])
    typed = sales.typed_sales(raw)
    dups = sales.duplicate_sales(typed).collect()
    assert sorted(r["stt"] for r in dups) == [2, 3]
    report = sales.quality_report(raw).collect()[0].asDict()
    assert report["raw_rows"] == report["quarantined_rows"] + report["typed_rows"] == 5
    assert report["incomplete_rows"] == 1
    assert report["duplicate_rows"] == 2


def test_approx_fences_rank_bound(spark):
    values = list(range(1, 2001))
    typed = sales.typed_sales(quantities(spark, values))
    f = sales.approx_iqr_fences(typed).collect()[0]
    n = len(values)
    assert abs((f["q1"] - 1) - 0.25 * (n - 1)) <= 0.01 * n
    assert abs((f["q3"] - 1) - 0.75 * (n - 1)) <= 0.01 * n
