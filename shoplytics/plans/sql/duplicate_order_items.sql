-- duplicate_order_items: reference statement of the report, DuckDB dialect.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY order_id, user_id, product_id, inventory_item_id ORDER BY id ASC NULLS FIRST, status ASC NULLS FIRST, created_at ASC NULLS FIRST, shipped_at ASC NULLS FIRST, delivered_at ASC NULLS FIRST, returned_at ASC NULLS FIRST, sale_price ASC NULLS FIRST) AS INTEGER) AS stt
    FROM order_item
)
SELECT * FROM numbered WHERE stt > 1
