-- brand_churn_histogram: reference statement of the report, DuckDB dialect.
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
items AS (
    SELECT o.*, l.cus_category, p.category, p.name AS product_name, p.brand, p.department
    FROM order_item o
    JOIN labels l ON o.user_id = l.user_id
    LEFT JOIN products p ON o.product_id = p.id
),
rates AS (
    SELECT brand AS brand, count(*) AS number_all,
           count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
    FROM items
    GROUP BY 1
),
brand_rates AS (SELECT brand, CAST(number_all AS BIGINT) AS number_all, CAST(number_churn AS BIGINT) AS number_churn,
       ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM rates
WHERE brand IS NOT NULL AND number_churn > 0
)

SELECT churn_perc, count(DISTINCT brand) AS number_of_brand FROM brand_rates
GROUP BY churn_perc HAVING count(DISTINCT brand) > 50 ORDER BY churn_perc DESC
