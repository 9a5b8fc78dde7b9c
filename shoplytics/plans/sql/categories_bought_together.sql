WITH contents AS (
    SELECT DISTINCT o.order_id, p.category
    FROM order_item o JOIN products p ON p.id = o.product_id
    WHERE o.status IS NOT NULL AND o.status NOT IN ('Cancelled', 'Returned') AND p.category IS NOT NULL
), singles AS (
    SELECT category, count(*) AS n FROM contents GROUP BY category
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both,
       any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / CAST(any_value(sa.n) * any_value(sb.n) AS DOUBLE) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.category < b.category
JOIN singles sa ON sa.category = a.category
JOIN singles sb ON sb.category = b.category
GROUP BY a.category, b.category
