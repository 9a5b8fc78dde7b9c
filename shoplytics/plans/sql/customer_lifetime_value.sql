-- customer_lifetime_value: reference statement of the report, DuckDB dialect.
SELECT user_id, min(created_at) AS first_purchase, max(created_at) AS last_purchase,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
       sum(sale_price) AS revenue,
       CAST((year(max(created_at)) - year(min(created_at))) * 12
            + month(max(created_at)) - month(min(created_at)) + 1 AS INTEGER) AS months_active
FROM order_item
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
GROUP BY user_id
