-- repeat_purchase_interval: reference statement of the report, DuckDB dialect.
WITH orders AS (
    SELECT user_id, order_id, min(created_at) AS order_time
    FROM order_item
    WHERE user_id IS NOT NULL
      AND created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    GROUP BY user_id, order_id
),
gaps AS (
    SELECT user_id,
           date_sub('day', lag(order_time) OVER (PARTITION BY user_id ORDER BY order_time, order_id NULLS FIRST),
                    order_time) AS gap
    FROM orders
)
SELECT user_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days
FROM gaps GROUP BY user_id
