-- frequency_histogram: reference statement of the report, DuckDB dialect.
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
items AS (
    SELECT o.*, l.cus_category, p.category, p.name AS product_name, p.brand, p.department
    FROM order_item o
    JOIN labels l ON o.user_id = l.user_id
    LEFT JOIN products p ON o.product_id = p.id
),
freq AS (SELECT product_name, count(*) AS frequency FROM items GROUP BY product_name)
SELECT frequency, count(product_name) AS n_product FROM freq GROUP BY frequency
ORDER BY n_product DESC, frequency ASC
