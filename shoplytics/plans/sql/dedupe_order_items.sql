-- dedupe_order_items: reference statement of the report, DuckDB dialect.
SELECT DISTINCT * FROM order_item
