-- cohort_activity: reference statement of the report, DuckDB dialect.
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
SELECT * FROM cells ORDER BY cohort_date, index
