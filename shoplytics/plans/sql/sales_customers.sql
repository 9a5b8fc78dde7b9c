WITH lines AS (
    SELECT lower(customername) AS customer, * FROM typed_sales
), contacts AS (
    SELECT customer, phone, city, country, contactfullname FROM lines
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY orderdate DESC NULLS LAST, phone DESC NULLS LAST,
        city DESC NULLS LAST, country DESC NULLS LAST, contactfullname DESC NULLS LAST) = 1
), sums AS (
    SELECT customer, count(DISTINCT customername) AS spellings, min(orderdate) AS first_order, max(orderdate) AS last_order,
           count(*) AS order_lines, coalesce(sum(sales), 0) AS sales
    FROM lines GROUP BY customer
)
SELECT s.*, phone, city, country, contactfullname FROM sums s JOIN contacts c ON s.customer = c.customer
