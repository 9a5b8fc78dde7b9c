WITH dated AS (
    SELECT user_id, order_id, product_id, created_at, status, sale_price FROM order_item WHERE created_at IS NOT NULL
), firsts AS (
    SELECT DISTINCT ON (user_id) user_id, order_id, created_at AS since FROM dated ORDER BY user_id, created_at, order_id
), watched AS (
    SELECT * FROM firsts WHERE date_sub('day', since, (SELECT max(created_at) FROM dated)) > 90
), buyers AS (
    SELECT w.*, EXISTS (
        SELECT 1 FROM dated d
        WHERE d.user_id = w.user_id AND d.order_id <> w.order_id AND d.created_at > w.since
          AND date_sub('day', w.since, d.created_at) <= 90 AND d.status NOT IN ('Cancelled', 'Returned')) AS back
    FROM watched w
), basket AS (
    SELECT b.user_id, b.back, d.status, d.sale_price, p.category, p.retail_price
    FROM buyers b JOIN dated d ON d.user_id = b.user_id AND d.order_id = b.order_id LEFT JOIN products p ON d.product_id = p.id
), factors AS (
    SELECT 'outcome' AS factor, user_id, back,
           CASE WHEN bool_or(coalesce(status = 'Returned', false)) THEN 'returned'
                WHEN bool_or(coalesce(status = 'Cancelled', false)) THEN 'cancelled' ELSE 'kept' END AS value
    FROM basket GROUP BY user_id, back
    UNION ALL
    SELECT 'discount', user_id, back, CASE WHEN bool_or(coalesce(sale_price < retail_price, false)) THEN 'yes' ELSE 'no' END
    FROM basket GROUP BY user_id, back
    UNION ALL
    SELECT DISTINCT 'category', user_id, back, category FROM basket WHERE category IS NOT NULL
)
SELECT factor, value, count(*) AS buyers, count(*) FILTER (back) AS came_back, count(*) FILTER (back) / count(*) AS came_back_share
FROM factors GROUP BY factor, value
