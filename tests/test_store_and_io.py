"""Stored tables, CSV import and the stored jobs' round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import quality, sales, upsert
from shoplytics.plans import jobs
from shoplytics.sources import parts, schemas, store, tables
from tests.fixtures import items_g1, money


def scratch():
    return tempfile.mkdtemp(prefix="shoplytics-store-")


def test_each_run_has_its_own_folder(spark):
    root = scratch() + "/t"
    first = store.save(spark.range(3), root)
    second = store.save(spark.range(5).withColumn("kind", F.col("id") % 2), root, ["kind"])
    assert (first.count(), second.count()) == (3, 5)
    assert second.columns == ["id", "kind"]


def test_the_newest_complete_table_is_current(spark):
    root = scratch() + "/t"
    with pytest.raises(FileNotFoundError, match="no complete table"):
        store.current(spark, root)
    store.save(spark.range(3), root)
    store.save(spark.range(5), root)
    # a run that stored rows and then broke off
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/{store.run_name()}")
    assert store.current(spark.newSession(), root).count() == 5


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_deliveries_are_compacted_unnoticed(spark):
    root, items = scratch(), items_g1(spark).union(items_g1(spark))
    schema = items.schema
    assert parts.read(spark, root, schema).count() == 0
    for n in range(3):
        part = items.filter(items.id % 4 == n)
        assert parts.add(part, root) and not parts.add(part.orderBy("status"), root)
    # a compaction that wrote rows but was never finished
    name = f"{root}/compacted-0/run"
    spark.createDataFrame([("compacted-0", p) for p in parts.live_parts(spark, root)], "part string, merged string").write.parquet(f"{name}/merged")
    items.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{name}/rows")
    assert same_rows(parts.read(spark, root, schema), items.filter("id % 4 < 3"))
    # a delivery arrives while another compaction runs
    late = items.filter("id % 4 = 3")
    assert parts.compact(spark, root, schema, lambda rows: (parts.add(late, root), rows)[1]) == 3
    assert same_rows(parts.read(spark, root, schema), items) and len(parts.live_parts(spark, root)) == 2
    assert parts.compact(spark, root, schema) == 2 and parts.compact(spark, root, schema) == 0
    assert same_rows(parts.read(spark, root, schema), items) and len(parts.live_parts(spark, root)) == 1
    assert not parts.add(late, root)


def test_compactions_at_the_same_time_repeat_nothing(spark):
    root = scratch()
    for n in range(3):
        parts.add(spark.range(n, n + 1), root)
    both = lambda rows: (parts.compact(spark, root, "id long"), rows)[1]
    parts.compact(spark, root, "id long", both)
    assert sorted(r[0] for r in parts.read(spark, root, "id long").collect()) == [0, 1, 2]


def test_a_large_part_is_not_rewritten_for_a_few_small_ones(spark, monkeypatch):
    monkeypatch.setattr(parts, "OPENING", 10_000)
    root = scratch()
    parts.add(spark.range(100_000).coalesce(1), root)
    for n in (-1, -2, -2):  # the last delivery comes twice
        parts.add(spark.range(n, n + 1).coalesce(1), root)
    assert parts.compact(spark, root, "id long") == 2 and parts.compact(spark, root, "id long") == 0
    assert len(parts.live_parts(spark, root)) == 2
    assert same_rows(parts.read(spark, root, "id long"), spark.range(-2, 100_000))
    # rows that readers pass over may be in any part
    assert parts.compact(spark, root, "id long", lambda rows: rows.filter("id < 0")) == 2
    assert parts.read(spark, root, "id long").count() == 2


def test_rows_are_rewritten_seldom_and_few_parts_remain(monkeypatch):
    monkeypatch.setattr(parts, "OPENING", 10)
    sizes, written = {}, 0
    for n in range(1000):
        sizes[f"{n:04}"] = 10
        if len(due := parts._due(sizes, 1 << 30)) > 1:
            written += (total := sum(sizes.pop(name) for name in due))
            sizes[f"merged-{n}"] = total
        assert len(parts._due(sizes, 1 << 30)) < 2
    assert sum(sizes.values()) == 10_000 and len(sizes) <= 10 and written <= 10 * 10_000


def test_months_replace_only_themselves(spark):
    root = scratch() + "/items"
    items = items_g1(spark).union(items_g1(spark).limit(1).withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
    jobs.write_items_by_month(items, root)
    october = items.filter(F.month("created_at") == 10).limit(1)
    jobs.write_items_by_month(october, root)
    stored = jobs.read_items_by_month(spark, root)
    months = {r["purchase_month"]: r["count"] for r in stored.groupBy("purchase_month").count().collect()}
    assert months["2023-10"] == 1 and months[None] == 1
    assert months["2023-01"] == 1 and months["2023-12"] == 2
    assert sum(months.values()) == items.count() - 1


def test_deliveries_are_merged_once(spark):
    base = scratch()
    folder, root = f"{base}/order_item.parquet", f"{base}/target"
    items = items_g1(spark)
    unkeyed = items.filter("id = 1").withColumn("id", F.lit(None).cast("long"))
    items.filter("id <= 5").union(unkeyed).union(unkeyed).coalesce(1).write.parquet(folder)
    assert jobs.merge_deliveries(tables.order_items(spark, base), root).count() == 5
    # another delivery of the same year, with a changed row
    changed = items.filter("id in (5, 6)").withColumn("status", F.lit("Shipped"))
    changed.coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        rows = {r["id"]: r["status"] for r in jobs.merge_deliveries(tables.order_items(spark, base), root).collect()}
        assert set(rows) == {1, 2, 3, 4, 5, 6} and rows[5] == "Shipped"
    # a run that stopped before it noted its files: all are merged again, from an empty list
    os.rename(f"{root}/files", f"{root}/lost")
    assert {r["id"]: r["status"] for r in jobs.merge_deliveries(tables.order_items(spark, base), root).collect()} == rows
    assert jobs.rows_without_key(spark, root, schemas.ORDER_ITEM).count() == 2


def test_a_replay_under_another_name_changes_nothing(spark, monkeypatch):
    base = scratch()
    folder, root = f"{base}/order_item.parquet", f"{base}/target"
    monkeypatch.setattr(jobs, "RUNS", 3)  # compacts on the way
    first = items_g1(spark).withColumn("id", F.when(F.col("id") > 2, F.col("id")))
    second = items_g1(spark).filter("id = 5").withColumn("status", F.lit("Shipped"))
    for delivery in (first, second, first, first):
        delivery.coalesce(1).write.mode("append").parquet(folder)
        target = jobs.merge_deliveries(tables.order_items(spark, base), root)
    assert {r["id"]: r["status"] for r in target.collect()}[5] == "Shipped" and target.count() == 8
    assert jobs.rows_without_key(spark, root, schemas.ORDER_ITEM).count() == 2


@pytest.mark.parametrize("change", [lambda df: df.withColumnRenamed("user_id", "buyer"),
                                    lambda df: df.withColumn("user_id", F.col("user_id").cast("string"))])
def test_wrong_columns_fail(spark, change):
    folder = scratch()
    change(items_g1(spark)).write.parquet(f"{folder}/order_item.parquet")
    with pytest.raises(ValueError, match="user_id"):
        jobs.ingest_order_items(spark, folder)


@pytest.mark.parametrize("bad_first", [True, False])
def test_a_file_without_a_declared_column_fails(spark, bad_first):
    folder = scratch()
    whole, lacking = items_g1(spark), items_g1(spark).drop("user_id")
    for df in (lacking, whole) if bad_first else (whole, lacking):
        df.coalesce(1).write.mode("append").parquet(f"{folder}/order_item.parquet")
    with pytest.raises(Exception, match="user_id"):
        jobs.ingest_order_items(spark, folder)


def csv_folder(text: str) -> str:
    folder = scratch()
    os.mkdir(f"{folder}/products.csv")
    header = "id,cost,category,name,brand,retail_price,department,sku,distribution_center_id\n"
    with open(f"{folder}/products.csv/a.csv", "w") as file:
        # invented rows: spaces, quotes, commas, a line break, an empty string and a missing value
        file.write(header + '1,1.5000,"Tops, plain"," say ""hi""\nthere ","",2,Women,0012,\n')
    with open(f"{folder}/products.csv/b.csv", "w") as file:
        file.write(text if text.startswith("id") else header + text)
    return folder


def test_csv_text_survives_the_import(spark):
    got = jobs.ingest_products(spark, csv_folder("2,1,,é,b,2,Men,7,1\n")).orderBy("id").collect()
    assert tuple(got[0])[2:9] == ("Tops, plain", ' say "hi"\nthere ', "", got[0]["retail_price"], "Women", "0012", None)
    assert got[1]["category"] is None and got[1]["name"] == "é"


@pytest.mark.parametrize("text,column", [
    ("2,cheap,Tops,n,b,2,Men,7,1\n", "cost"), ("2,1.00001,Tops,n,b,2,Men,7,1\n", "cost"), ("x2,1,Tops,n,b,2,Men,7,1\n", "id"),
    ("id,price,category,name,brand,retail_price,department,sku,distribution_center_id\n", "price")])
def test_csv_that_doesnt_fit_fails_with_file_and_column(spark, text, column):
    with pytest.raises(Exception, match=rf"(?s)b\.csv.*{column}|{column}.*b\.csv"):
        jobs.ingest_products(spark, csv_folder(text))


def test_an_import_parses_each_file_once_and_reports_its_keys(spark, monkeypatch):
    folder, kept, parsed = scratch(), {}, spark.sparkContext.accumulator(0)
    # invented rows: a repeated key, the same id with another name, and missing ids
    rows = [(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (2, "a", "x"), (None, "a", "x"), (None, "a", "x"), (None, "b", "x")]
    typed = spark.createDataFrame([(i, money(1), "Tops", n, b, None, None, None, None) for i, n, b in rows], schemas.PRODUCTS)

    @F.udf("boolean")
    def counted(_):
        parsed.add(1)
        return True

    save = jobs._save
    monkeypatch.setattr(tables, "checked_table", lambda *_: typed.filter(counted("name")))
    monkeypatch.setattr(jobs, "_save", lambda s, df, d, name, *more: kept.setdefault(name, save(s, df, d, name, *more)))
    assert same_rows(jobs.ingest_products(spark, folder), typed) and parsed.value == len(rows)
    assert same_rows(kept["products_duplicate_keys"], quality.duplicate_rows(typed, schemas.PRODUCT_AUDIT_KEY))
    assert sorted((r["id"] or 0, r["stt"]) for r in kept["products_duplicate_keys"].collect()) == [(0, 2), (1, 2)]
    assert same_rows(kept["products_key_violations"], quality.key_counts(typed))


def test_jobs_read_csv_exports(spark, sf001):
    folder = scratch()
    raw = tables.sales_raw(spark, sf001).limit(500).cache()
    raw.write.csv(f"{folder}/sales_raw.csv", header=True, escape='"', emptyValue='""',
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    expected = sales.typed_sales(raw)
    got = jobs.ingest_sales(spark, folder)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    other = scratch()
    raw.withColumnRenamed("status", "state_of_order").write.csv(f"{other}/sales_raw.csv", header=True)
    with pytest.raises(Exception, match="(?i)header"):
        jobs.ingest_sales(spark, other)


def test_one_row_per_key_is_deterministic(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "id long, v string")
    got = sorted(tuple(r) for r in upsert.one_row_per_key(df).collect())
    assert got == [(1, "b"), (2, "c")]


def test_csv_import_round_trip(spark):
    folder = scratch()
    path = os.path.join(folder, "segments.csv")
    with open(path, "w") as fh:
        # invented lookup rows, with a quoted comma, doubled quotes and an empty string
        fh.write('segment,scores\n"loyal, core",111\n"say ""hi""",112\n"",113\n,114\n')
    df = tables.read_segment_csv(spark, path)
    assert [tuple(r) for r in df.orderBy("scores").collect()] == [
        ("loyal, core", "111"), ('say "hi"', "112"), ("", "113"), (None, "114")]
    text = tables.read_csv_text(spark, path, ["a", "b"])
    assert text.schema.fieldNames() == ["a", "b"]


def test_parquet_typed_round_trip(spark):
    folder = scratch()
    items = items_g1(spark)
    items.write.parquet(os.path.join(folder, "order_item.parquet"))
    back = tables.order_items(spark, folder)
    assert back.schema == schemas.ORDER_ITEM
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, items.collect()))


def test_merge_order_items_on_sample(spark, sf001):
    items = tables.order_items(spark, sf001)
    target = jobs.merge_order_items(spark, sf001)
    assert target.count() == items.filter("id is not null").select("id").distinct().count()
    assert target.groupBy("id").count().filter("count > 1").count() == 0
    stable = (items.filter("id is not null").dropDuplicates()
              .groupBy("id").count().filter("count = 1").select("id"))
    expected = items.join(stable, "id").dropDuplicates()
    got = target.join(stable, "id")
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    again = jobs.merge_order_items(spark, sf001)
    assert again.count() == target.count()
