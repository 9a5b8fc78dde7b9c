-- orphan_order_items: reference statement of the report, DuckDB dialect.
SELECT o.id, o.order_id, o.user_id, o.product_id,
       o.product_id IS NULL OR o.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) AS missing_product,
       o.user_id IS NULL OR o.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) AS missing_user
FROM order_item o
WHERE o.product_id IS NULL OR o.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
   OR o.user_id IS NULL OR o.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
