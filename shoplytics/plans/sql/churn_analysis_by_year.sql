WITH labels AS (
    SELECT year, user_id, CASE WHEN date_sub('day', max(created_at), year_end) > 90 THEN 'churn' ELSE 'normal' END AS cus_category
    FROM (SELECT year(created_at) AS year, make_timestamp(year(created_at), 12, 31, 0, 0, 0) AS year_end, * FROM order_item)
    WHERE created_at <= year_end AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    GROUP BY year, year_end, user_id
), customers AS (
    SELECT l.year, l.cus_category, u.gender, u.traffic_source,
           CASE WHEN age <= 15 THEN 'children' WHEN age <= 24 THEN 'youth' WHEN age <= 64 THEN 'adult' ELSE 'senior' END AS age_group
    FROM users u JOIN labels l ON u.id = l.user_id
), items AS (
    SELECT l.year, l.cus_category, p.category, p.brand, p.name,
           CASE WHEN sale_price <= 100 THEN '0-100$' WHEN sale_price <= 300 THEN '101-300$'
                WHEN sale_price <= 700 THEN '301-700$' ELSE '701-1000$' END AS price_group
    FROM order_item o JOIN labels l ON o.user_id = l.user_id LEFT JOIN products p ON o.product_id = p.id
), valued AS (
    SELECT year, 'gender' AS dimension, gender AS value, cus_category FROM customers
    UNION ALL SELECT year, 'age_group', age_group, cus_category FROM customers
    UNION ALL SELECT year, 'traffic_source', traffic_source, cus_category FROM customers
    UNION ALL SELECT year, 'category', category, cus_category FROM items
    UNION ALL SELECT year, 'brand', brand, cus_category FROM items
    UNION ALL SELECT year, 'product_name', name, cus_category FROM items
    UNION ALL SELECT year, 'price_group', price_group, cus_category FROM items
), counts AS (
    SELECT year, dimension, value, count(*) AS number_all, count(*) FILTER (cus_category = 'churn') AS number_churn
    FROM valued WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, (200 * number_churn + number_all) // (2 * number_all) / 100.0 AS churn_perc FROM counts WHERE number_churn > 0
