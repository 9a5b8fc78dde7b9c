-- ingest_order_items: reference statement of the report, DuckDB dialect.
SELECT * FROM order_item
