WITH homes AS (
    SELECT DISTINCT id, country FROM users
), costs AS (
    SELECT DISTINCT id, cost FROM products
), bought AS (
    SELECT strftime(o.created_at, '%Y-%m') AS month, h.country, o.user_id, o.order_id, o.sale_price, c.cost,
           strftime(min(o.created_at) OVER (PARTITION BY o.user_id), '%Y-%m') AS first_month
    FROM order_item o LEFT JOIN homes h ON o.user_id = h.id LEFT JOIN costs c ON o.product_id = c.id
    WHERE o.created_at IS NOT NULL AND o.status IS NOT NULL AND o.status NOT IN ('Cancelled', 'Returned')
)
SELECT month, CASE WHEN grouping(country) = 1 THEN 'shop' ELSE 'country' END AS level, country,
       count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (month = first_month) AS new_buyers,
       coalesce(sum(sale_price), 0) AS revenue, coalesce(sum(sale_price - cost), 0) AS gross_profit
FROM bought GROUP BY GROUPING SETS ((month, country), (month))
