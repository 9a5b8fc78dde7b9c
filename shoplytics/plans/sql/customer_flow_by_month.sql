WITH bought AS (
    SELECT user_id, created_at FROM order_item
    WHERE created_at IS NOT NULL AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), span AS (
    SELECT date_trunc('month', min(created_at)) AS a, date_trunc('month', max(created_at)) AS b FROM bought
), months AS (
    SELECT unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 MONTH)) AS start FROM span
), edges AS (
    SELECT start AS edge FROM months UNION SELECT start + INTERVAL 1 MONTH FROM months
), active AS (
    SELECT DISTINCT e.edge, b.user_id FROM edges e JOIN bought b
      ON b.created_at < e.edge AND e.edge < b.created_at + INTERVAL 91 DAY
), firsts AS (
    SELECT user_id, date_trunc('month', min(created_at)) AS start FROM bought GROUP BY user_id
), states AS (
    SELECT m.start, u.user_id, f.start = m.start AS is_new,
           EXISTS (SELECT 1 FROM active a WHERE a.edge = m.start AND a.user_id = u.user_id) AS opens,
           EXISTS (SELECT 1 FROM active a WHERE a.edge = m.start + INTERVAL 1 MONTH AND a.user_id = u.user_id) AS closes
    FROM months m CROSS JOIN (SELECT DISTINCT user_id FROM bought) u JOIN firsts f USING (user_id)
)
SELECT strftime(start, '%Y-%m') AS month,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (closes AND NOT opens AND NOT is_new) AS reactivated,
       count(*) FILTER (opens AND NOT closes) AS lapsed,
       count(*) FILTER (closes) AS active
FROM states GROUP BY start ORDER BY month
