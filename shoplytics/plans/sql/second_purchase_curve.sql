WITH dates AS (
    SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day
    FROM order_item
    WHERE created_at IS NOT NULL AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), buyers AS (
    SELECT user_id, list(day ORDER BY day) AS days FROM dates GROUP BY user_id
), waits AS (
    SELECT len(days) > 1 AS returned,
           coalesce(days[2], (SELECT max(day) FROM dates)) - days[1] AS waited
    FROM buyers
), returns AS (
    SELECT waited AS day, count(*) AS returned FROM waits WHERE returned GROUP BY waited
), risk AS (
    SELECT r.day, r.returned, (SELECT count(*) FROM waits w WHERE w.waited >= r.day) AS at_risk FROM returns r
)
SELECT CAST(day AS INTEGER) AS day, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS returned_share
FROM risk
ORDER BY day
