WITH days AS (
    SELECT DATE '2022-12-31' AS day UNION ALL SELECT DATE '2023-12-31'
), metrics AS (
    SELECT day, user_id, date_diff('day', CAST(max(created_at) AS DATE), day) AS r, count(*) AS f,
           coalesce(sum(sale_price), 0) AS m
    FROM order_item JOIN days ON CAST(created_at AS DATE) <= day
    WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    GROUP BY day, user_id
), scores AS (
    SELECT day, user_id,
           concat(ntile(5) OVER (PARTITION BY day ORDER BY r DESC, user_id),
                  ntile(5) OVER (PARTITION BY day ORDER BY f, user_id),
                  ntile(5) OVER (PARTITION BY day ORDER BY m, user_id)) AS code
    FROM metrics
), segments AS (
    SELECT day, user_id, segment FROM scores LEFT JOIN segment_score ON code = CAST(scores AS VARCHAR)
)
SELECT a.segment AS segment_from, b.segment AS segment_to, count(*) AS customers
FROM segments a JOIN segments b ON a.user_id = b.user_id AND a.day < b.day
GROUP BY ALL
