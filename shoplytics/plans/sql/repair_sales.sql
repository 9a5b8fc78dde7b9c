WITH lines AS (
    SELECT * FROM typed_sales
), dates AS (
    SELECT ordernumber AS number, min(orderdate) AS day FROM lines GROUP BY ordernumber HAVING count(DISTINCT orderdate) = 1
)
SELECT * EXCLUDE (number, day) REPLACE (
    coalesce(quantityordered, TRY_CAST(round(CAST(sales AS DOUBLE) / nullif(priceeach, 0), 4) AS DECIMAL(18,4))) AS quantityordered,
    coalesce(priceeach, TRY_CAST(round(CAST(sales AS DOUBLE) / nullif(quantityordered, 0), 4) AS DECIMAL(18,4))) AS priceeach,
    coalesce(sales, TRY_CAST(round(CAST(quantityordered AS DECIMAL(18,4)) * priceeach, 4) AS DECIMAL(18,4))) AS sales,
    coalesce(orderdate, day) AS orderdate)
FROM lines LEFT JOIN dates ON ordernumber = number
