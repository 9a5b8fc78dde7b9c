-- shop_rfm_segments: reference statement of the report, DuckDB dialect.
WITH metrics AS (
    SELECT user_id, CAST(current_date - max(CAST(created_at AS DATE)) AS INTEGER) AS r,
           CAST(count(*) AS BIGINT) AS f, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(28,4)) AS m
    FROM order_item WHERE created_at IS NOT NULL AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    GROUP BY user_id
),
scores AS (
    SELECT *, CAST(ntile(5) OVER (ORDER BY r DESC, user_id ASC) AS VARCHAR)
              || CAST(ntile(5) OVER (ORDER BY f ASC, user_id ASC) AS VARCHAR)
              || CAST(ntile(5) OVER (ORDER BY m ASC, user_id ASC) AS VARCHAR) AS rfm
    FROM metrics
)
SELECT s.user_id, s.r, s.f, s.m, s.rfm, g.segment
FROM scores s LEFT JOIN segment_score g ON s.rfm = g.scores
