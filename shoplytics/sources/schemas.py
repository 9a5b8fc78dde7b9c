"""Declared schemas of the input and derived tables.

Identifiers are ``bigint``, money and quantities ``decimal(18,4)``, times are
zone-less ``timestamp_ntz``. The sales export arrives as text in every column
and is retyped by :mod:`shoplytics.operators.sales`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

ORDER_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("inventory_item_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("shipped_at", T.TimestampNTZType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("returned_at", T.TimestampNTZType()),
    T.StructField("sale_price", MONEY),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cost", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("retail_price", MONEY),
    T.StructField("department", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("distribution_center_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Column order of the sales export (every column is text on arrival).
SALES_COLUMNS = [
    "ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales",
    "orderdate", "status", "productline", "msrp", "productcode",
    "customername", "phone", "addressline1", "addressline2", "city", "state",
    "postalcode", "country", "territory", "contactfullname", "dealsize",
]

SALES_RAW = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

# Types after retyping; columns not listed stay text.
SALES_TYPES = {
    "ordernumber": T.IntegerType(),
    "quantityordered": MONEY,
    "priceeach": MONEY,
    "orderlinenumber": MONEY,
    "sales": MONEY,
    "orderdate": T.DateType(),
    "msrp": MONEY,
}

SALES = T.StructType([
    T.StructField(c, SALES_TYPES.get(c, T.StringType())) for c in SALES_COLUMNS
])

# The six fields an order line needs before it can be analysed.
SALES_REQUIRED = ["ordernumber", "quantityordered", "priceeach",
                  "orderlinenumber", "sales", "orderdate"]

SEGMENT_SCORE = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("scores", T.StringType()),
])

TABLE_SCHEMAS = {
    "order_item": ORDER_ITEM,
    "products": PRODUCTS,
    "users": USERS,
    "sales_raw": SALES_RAW,
    "segment_score": SEGMENT_SCORE,
}

# Business key that identifies one sold item independently of its id.
ORDER_ITEM_BUSINESS_KEY = ["order_id", "user_id", "product_id", "inventory_item_id"]
PRODUCT_AUDIT_KEY = ["id", "cost", "category", "name"]
