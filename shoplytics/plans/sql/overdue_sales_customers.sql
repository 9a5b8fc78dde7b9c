WITH lines AS (
    SELECT lower(customername) AS customer, orderdate, sales FROM typed_sales WHERE orderdate IS NOT NULL
), gaps AS (
    SELECT customer, orderdate,
           date_diff('day', lag(orderdate) OVER (PARTITION BY customer ORDER BY orderdate), orderdate) AS gap
    FROM (SELECT DISTINCT customer, orderdate FROM lines)
), rhythm AS (
    SELECT customer, count(*) AS order_dates, max(orderdate) AS last_order, median(gap) AS usual_gap, max(gap) AS longest_gap,
           date_diff('day', max(orderdate), (SELECT max(orderdate) FROM lines)) AS days_silent
    FROM gaps GROUP BY customer
), earned AS (
    SELECT customer, coalesce(sum(sales), 0) AS sales FROM lines GROUP BY customer
)
SELECT r.*, sales FROM rhythm r JOIN earned e ON r.customer = e.customer WHERE days_silent > longest_gap
