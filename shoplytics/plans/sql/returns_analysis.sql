WITH goods AS (
    SELECT DISTINCT id, category, brand, name, department FROM products
), sold AS (
    SELECT o.status, o.sale_price, g.*,
           CASE WHEN sale_price <= 100 THEN '0-100$' WHEN sale_price <= 300 THEN '101-300$'
                WHEN sale_price <= 700 THEN '301-700$' ELSE '701-1000$' END AS price_group
    FROM order_item o LEFT JOIN goods g ON o.product_id = g.id
), valued AS (
    SELECT 'category' AS dimension, category AS value, status, sale_price FROM sold
    UNION ALL SELECT 'brand', brand, status, sale_price FROM sold
    UNION ALL SELECT 'product_name', name, status, sale_price FROM sold
    UNION ALL SELECT 'department', department, status, sale_price FROM sold
    UNION ALL SELECT 'price_group', price_group, status, sale_price FROM sold
)
SELECT dimension, value, count(*) AS items,
       count(*) FILTER (status = 'Returned') AS returned,
       count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(*) FILTER (status = 'Returned') / nullif(count(*) - count(*) FILTER (status = 'Cancelled'), 0) AS return_rate,
       coalesce(sum(sale_price) FILTER (status = 'Returned'), 0) AS returned_value,
       coalesce(sum(sale_price) FILTER (status = 'Cancelled'), 0) AS cancelled_value
FROM valued GROUP BY ALL
