-- churn_threshold_sweep: reference statement of the report, DuckDB dialect.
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
t(threshold) AS (VALUES (30), (60), (90), (120), (180), (270)),
c AS (
    SELECT t.threshold, (SELECT count(*) FROM labels) AS number_all,
           (SELECT count(*) FROM labels WHERE days_idle > t.threshold) AS number_churn
    FROM t
)
SELECT CAST(threshold AS INTEGER) AS threshold, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn,
       CASE WHEN number_all = 0 THEN 0.0 ELSE ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 END AS churn_perc
FROM c ORDER BY threshold
