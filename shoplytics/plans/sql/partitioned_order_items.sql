-- partitioned_order_items: reference statement of the report, DuckDB dialect.
SELECT strftime(created_at, '%Y-%m') AS purchase_month, count(*) AS n_items
FROM order_item GROUP BY 1 ORDER BY 1 NULLS FIRST
