WITH bought AS (
    SELECT user_id, created_at, sale_price, min(created_at) OVER (PARTITION BY user_id) AS first
    FROM order_item
    WHERE created_at IS NOT NULL AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), cells AS (
    SELECT strftime(first, '%Y-%m') AS cohort_date,
           date_diff('month', date_trunc('month', first), date_trunc('month', created_at)) + 1 AS month_index,
           count(DISTINCT user_id) AS customer, sum(sale_price) AS revenue
    FROM bought GROUP BY 1, 2
)
SELECT c.*, (20000 * c.customer + f.customer) // (2 * f.customer) / 100.0 AS retention
FROM cells c JOIN cells f ON c.cohort_date = f.cohort_date AND f.month_index = 1
