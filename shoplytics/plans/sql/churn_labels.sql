-- churn_labels: reference statement of the report, DuckDB dialect.
WITH labels AS (
    SELECT user_id, max(created_at) AS latest_date,
           date_sub('day', max(created_at), TIMESTAMP '2023-12-31 00:00:00') AS days_idle,
           CASE WHEN date_sub('day', max(created_at), TIMESTAMP '2023-12-31 00:00:00') > 90
                THEN 'churn' ELSE 'normal' END AS cus_category
    FROM order_item
    WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    GROUP BY user_id
)
SELECT user_id, latest_date, CAST(days_idle AS BIGINT) AS days_idle, cus_category FROM labels
