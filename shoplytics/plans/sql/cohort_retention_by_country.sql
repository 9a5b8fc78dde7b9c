-- cohort_retention_by_country: reference statement of the report, DuckDB dialect.
WITH first_date AS (
    SELECT created_at, first_date, user_id, sale_price FROM (
        SELECT created_at, min(created_at) OVER (PARTITION BY user_id) AS first_date, user_id, sale_price
        FROM order_item WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    ) b
    WHERE first_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
),
cohort_index AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_date,
           CAST((year(created_at) - year(first_date)) * 12 + (month(created_at) - month(first_date)) + 1 AS INTEGER) AS index,
           user_id, sale_price
    FROM first_date
    WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
),
user_country AS (
    SELECT id, CASE WHEN count(*) = 1 THEN min(country) END AS country
    FROM (SELECT DISTINCT * FROM users) d GROUP BY id
),
cells AS (
    SELECT uc.country, ci.cohort_date, ci.index, count(DISTINCT ci.user_id) AS customer
    FROM cohort_index ci LEFT JOIN user_country uc ON ci.user_id = uc.id
    WHERE ci.index <= 12
    GROUP BY uc.country, ci.cohort_date, ci.index
),
matrix AS (
    SELECT country, cohort_date, CAST(coalesce(sum(customer) FILTER (WHERE index = 1), 0) AS BIGINT) AS t1,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 2), 0) AS BIGINT) AS t2,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 3), 0) AS BIGINT) AS t3,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 4), 0) AS BIGINT) AS t4,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 5), 0) AS BIGINT) AS t5,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 6), 0) AS BIGINT) AS t6,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 7), 0) AS BIGINT) AS t7,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 8), 0) AS BIGINT) AS t8,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 9), 0) AS BIGINT) AS t9,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 10), 0) AS BIGINT) AS t10,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 11), 0) AS BIGINT) AS t11,
           CAST(coalesce(sum(customer) FILTER (WHERE index = 12), 0) AS BIGINT) AS t12
    FROM cells GROUP BY country, cohort_date
)
SELECT country, cohort_date, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t2 + t1) // (2 * t1)) / 100.0 END AS r2, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t3 + t1) // (2 * t1)) / 100.0 END AS r3, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t4 + t1) // (2 * t1)) / 100.0 END AS r4, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t5 + t1) // (2 * t1)) / 100.0 END AS r5, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t6 + t1) // (2 * t1)) / 100.0 END AS r6, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t7 + t1) // (2 * t1)) / 100.0 END AS r7, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t8 + t1) // (2 * t1)) / 100.0 END AS r8, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t9 + t1) // (2 * t1)) / 100.0 END AS r9, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t10 + t1) // (2 * t1)) / 100.0 END AS r10, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t11 + t1) // (2 * t1)) / 100.0 END AS r11, CASE WHEN t1 = 0 THEN NULL ELSE ((20000 * t12 + t1) // (2 * t1)) / 100.0 END AS r12
FROM matrix ORDER BY country NULLS FIRST, cohort_date
