-- key_violations: reference statement of the report, DuckDB dialect.
SELECT 'order_item' AS table_name, id, count(*) AS rows FROM order_item GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products' AS table_name, id, count(*) AS rows FROM products GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'users' AS table_name, id, count(*) AS rows FROM users GROUP BY id HAVING id IS NULL OR count(*) > 1
