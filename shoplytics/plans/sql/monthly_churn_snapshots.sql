-- monthly_churn_snapshots: reference statement of the report, DuckDB dialect.
WITH months AS (
    SELECT CAST(m AS INTEGER) AS month,
           CAST(last_day(make_date(2023, CAST(m AS INTEGER), 1)) AS TIMESTAMP) AS as_of
    FROM range(1, 13) r(m)
),
buyers AS (
    SELECT mo.month, mo.as_of, o.user_id, max(o.created_at) AS latest
    FROM months mo JOIN order_item o
      ON o.created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND mo.as_of
     AND o.status IS NOT NULL AND o.status NOT IN ('Cancelled', 'Returned')
    GROUP BY mo.month, mo.as_of, o.user_id
),
agg AS (
    SELECT month, count(*) AS number_all,
           count(*) FILTER (WHERE date_sub('day', latest, as_of) > 90) AS number_churn
    FROM buyers GROUP BY month
)
SELECT mo.month, CAST(coalesce(number_all, 0) AS BIGINT) AS number_all,
       CAST(coalesce(number_churn, 0) AS BIGINT) AS number_churn,
       CASE WHEN coalesce(number_all, 0) = 0 THEN 0.0 ELSE ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 END AS churn_perc
FROM months mo LEFT JOIN agg USING (month) ORDER BY mo.month
