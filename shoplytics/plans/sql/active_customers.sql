-- active_customers: reference statement of the report, DuckDB dialect.
SELECT * FROM users
WHERE id IN (SELECT user_id FROM order_item WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned'))
