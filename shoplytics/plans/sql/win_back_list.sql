WITH bought AS (
    SELECT * FROM order_item
    WHERE created_at BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-12-31'
      AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), churned AS (
    SELECT user_id, max(created_at) AS latest_date, coalesce(sum(sale_price), 0) AS spend
    FROM bought GROUP BY user_id HAVING TIMESTAMP '2023-12-31' - max(created_at) >= INTERVAL 91 DAY
), liked AS (
    SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) AS place
    FROM bought JOIN (SELECT DISTINCT id, category FROM products WHERE category IS NOT NULL) p ON p.id = product_id
    GROUP BY user_id, category
)
SELECT c.user_id, u.first_name, u.email, u.country, c.latest_date,
       CAST(c.spend AS DECIMAL(28, 4)) AS spend, l.category AS favourite_category
FROM churned c
JOIN (SELECT DISTINCT id, first_name, email, country FROM users WHERE email IS NOT NULL) u ON u.id = c.user_id
LEFT JOIN liked l ON l.user_id = c.user_id AND l.place = 1
