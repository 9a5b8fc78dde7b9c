-- first_purchases: reference statement of the report, DuckDB dialect.
WITH first_date AS (
    SELECT created_at, first_date, user_id, sale_price FROM (
        SELECT created_at, min(created_at) OVER (PARTITION BY user_id) AS first_date, user_id, sale_price
        FROM order_item WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    ) b
    WHERE first_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
)
SELECT * FROM first_date
