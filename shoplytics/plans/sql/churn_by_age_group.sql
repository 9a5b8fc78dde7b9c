-- churn_by_age_group: reference statement of the report, DuckDB dialect.
WITH labels AS (
    SELECT user_id, max(created_at) AS latest_date,
           date_sub('day', max(created_at), TIMESTAMP '2023-12-31 00:00:00') AS days_idle,
           CASE WHEN date_sub('day', max(created_at), TIMESTAMP '2023-12-31 00:00:00') > 90
                THEN 'churn' ELSE 'normal' END AS cus_category
    FROM order_item
    WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    GROUP BY user_id
),
customers AS (
    SELECT u.*, l.cus_category FROM users u JOIN labels l ON u.id = l.user_id
),
rates AS (
    SELECT CASE WHEN age <= 15 THEN 'children' WHEN age <= 24 THEN 'youth' WHEN age <= 64 THEN 'adult' ELSE 'senior' END AS age_group, count(*) AS number_all,
           count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
    FROM customers
    GROUP BY 1
)
SELECT age_group, CAST(number_all AS BIGINT) AS number_all, CAST(number_churn AS BIGINT) AS number_churn,
       ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM rates
WHERE age_group IS NOT NULL AND number_churn > 0
ORDER BY churn_perc DESC, age_group ASC NULLS FIRST
