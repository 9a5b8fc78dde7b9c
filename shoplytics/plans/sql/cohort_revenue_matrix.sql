-- cohort_revenue_matrix: reference statement of the report, DuckDB dialect.
WITH first_date AS (
    SELECT created_at, first_date, user_id, sale_price FROM (
        SELECT created_at, min(created_at) OVER (PARTITION BY user_id) AS first_date, user_id, sale_price
        FROM order_item WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    ) b
    WHERE first_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
),
cohort_index AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_date,
           CAST((year(created_at) - year(first_date)) * 12 + (month(created_at) - month(first_date)) + 1 AS INTEGER) AS index,
           user_id, sale_price
    FROM first_date
    WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
),
cells AS (
    SELECT cohort_date, index, CAST(sum(sale_price) AS DOUBLE) AS revenue,
           CAST(count(DISTINCT user_id) AS BIGINT) AS customer
    FROM cohort_index WHERE index <= 12 GROUP BY cohort_date, index
)
SELECT cohort_date, CAST(coalesce(sum(revenue) FILTER (WHERE index = 1), 0) AS DOUBLE) AS r1,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 2), 0) AS DOUBLE) AS r2,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 3), 0) AS DOUBLE) AS r3,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 4), 0) AS DOUBLE) AS r4,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 5), 0) AS DOUBLE) AS r5,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 6), 0) AS DOUBLE) AS r6,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 7), 0) AS DOUBLE) AS r7,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 8), 0) AS DOUBLE) AS r8,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 9), 0) AS DOUBLE) AS r9,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 10), 0) AS DOUBLE) AS r10,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 11), 0) AS DOUBLE) AS r11,
       CAST(coalesce(sum(revenue) FILTER (WHERE index = 12), 0) AS DOUBLE) AS r12
FROM cells GROUP BY cohort_date ORDER BY cohort_date
