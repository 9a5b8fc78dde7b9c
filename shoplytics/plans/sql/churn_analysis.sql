-- churn_analysis: reference statement of the report, DuckDB dialect.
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
items AS (
    SELECT o.*, l.cus_category, p.category, p.name AS product_name, p.brand
    FROM order_item o JOIN labels l ON o.user_id = l.user_id
    LEFT JOIN products p ON o.product_id = p.id
)
SELECT 'gender' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(gender AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM customers GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
UNION ALL
SELECT 'age_group' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(CASE WHEN age <= 15 THEN 'children' WHEN age <= 24 THEN 'youth' WHEN age <= 64 THEN 'adult' ELSE 'senior' END AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM customers GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
UNION ALL
SELECT 'traffic_source' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(traffic_source AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM customers GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
UNION ALL
SELECT 'category' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(category AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM items GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
UNION ALL
SELECT 'brand' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(brand AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM items GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
UNION ALL
SELECT 'product_name' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(product_name AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM items GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
UNION ALL
SELECT 'price_group' AS dimension, value, CAST(number_all AS BIGINT) AS number_all,
       CAST(number_churn AS BIGINT) AS number_churn, ((200 * number_churn + number_all) // (2 * number_all)) / 100.0 AS churn_perc
FROM (SELECT CAST(CASE WHEN sale_price <= 100 THEN '0-100$' WHEN sale_price <= 300 THEN '101-300$' WHEN sale_price <= 700 THEN '301-700$' ELSE '701-1000$' END AS VARCHAR) AS value, count(*) AS number_all,
             count(*) FILTER (WHERE cus_category = 'churn') AS number_churn
      FROM items GROUP BY 1) g
WHERE value IS NOT NULL AND number_churn > 0
