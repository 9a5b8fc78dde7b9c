-- duplicate_products: reference statement of the report, DuckDB dialect.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY id, cost, category, name ORDER BY brand ASC NULLS FIRST, retail_price ASC NULLS FIRST, department ASC NULLS FIRST, sku ASC NULLS FIRST, distribution_center_id ASC NULLS FIRST) AS INTEGER) AS stt
    FROM products
)
SELECT * FROM numbered WHERE stt > 1
