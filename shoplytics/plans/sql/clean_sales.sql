-- clean_sales: reference statement of the report, DuckDB dialect.
WITH annotated AS (
    SELECT CASE WHEN regexp_full_match(trim(ordernumber, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(ordernumber, ' ' || chr(9)) AS INTEGER) END AS ordernumber, CASE WHEN regexp_full_match(trim(quantityordered, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(quantityordered, ' ' || chr(9)) AS DECIMAL(18,4)) END AS quantityordered, CASE WHEN regexp_full_match(trim(priceeach, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(priceeach, ' ' || chr(9)) AS DECIMAL(18,4)) END AS priceeach, CASE WHEN regexp_full_match(trim(orderlinenumber, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(orderlinenumber, ' ' || chr(9)) AS DECIMAL(18,4)) END AS orderlinenumber, CASE WHEN regexp_full_match(trim(sales, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(sales, ' ' || chr(9)) AS DECIMAL(18,4)) END AS sales, CAST(try_strptime(trim(orderdate, ' ' || chr(9)), '%m/%d/%Y %H:%M') AS DATE) AS orderdate, trim(status, ' ') AS status, trim(productline, ' ') AS productline, CASE WHEN regexp_full_match(trim(msrp, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(msrp, ' ' || chr(9)) AS DECIMAL(18,4)) END AS msrp, trim(productcode, ' ') AS productcode, trim(customername, ' ') AS customername, trim(phone, ' ') AS phone, trim(addressline1, ' ') AS addressline1, trim(addressline2, ' ') AS addressline2, trim(city, ' ') AS city, state, trim(postalcode, ' ') AS postalcode, trim(country, ' ') AS country, trim(territory, ' ') AS territory, trim(contactfullname, ' ') AS contactfullname, trim(dealsize, ' ') AS dealsize,
           CASE WHEN ordernumber IS NOT NULL AND CASE WHEN regexp_full_match(trim(ordernumber, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(ordernumber, ' ' || chr(9)) AS INTEGER) END IS NULL THEN 'ordernumber' WHEN quantityordered IS NOT NULL AND CASE WHEN regexp_full_match(trim(quantityordered, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(quantityordered, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN 'quantityordered' WHEN priceeach IS NOT NULL AND CASE WHEN regexp_full_match(trim(priceeach, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(priceeach, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN 'priceeach' WHEN orderlinenumber IS NOT NULL AND CASE WHEN regexp_full_match(trim(orderlinenumber, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(orderlinenumber, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN 'orderlinenumber' WHEN sales IS NOT NULL AND CASE WHEN regexp_full_match(trim(sales, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(sales, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN 'sales' WHEN orderdate IS NOT NULL AND CAST(try_strptime(trim(orderdate, ' ' || chr(9)), '%m/%d/%Y %H:%M') AS DATE) IS NULL THEN 'orderdate' WHEN msrp IS NOT NULL AND CASE WHEN regexp_full_match(trim(msrp, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(msrp, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN 'msrp' END AS bad_column,
           CASE WHEN ordernumber IS NOT NULL AND CASE WHEN regexp_full_match(trim(ordernumber, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(ordernumber, ' ' || chr(9)) AS INTEGER) END IS NULL THEN ordernumber WHEN quantityordered IS NOT NULL AND CASE WHEN regexp_full_match(trim(quantityordered, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(quantityordered, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN quantityordered WHEN priceeach IS NOT NULL AND CASE WHEN regexp_full_match(trim(priceeach, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(priceeach, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN priceeach WHEN orderlinenumber IS NOT NULL AND CASE WHEN regexp_full_match(trim(orderlinenumber, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(orderlinenumber, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN orderlinenumber WHEN sales IS NOT NULL AND CASE WHEN regexp_full_match(trim(sales, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(sales, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN sales WHEN orderdate IS NOT NULL AND CAST(try_strptime(trim(orderdate, ' ' || chr(9)), '%m/%d/%Y %H:%M') AS DATE) IS NULL THEN orderdate WHEN msrp IS NOT NULL AND CASE WHEN regexp_full_match(trim(msrp, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})') THEN TRY_CAST(trim(msrp, ' ' || chr(9)) AS DECIMAL(18,4)) END IS NULL THEN msrp END AS bad_value,
           ordernumber AS raw_ordernumber, customername AS raw_customername
    FROM sales_raw
),
typed AS (SELECT ordernumber, quantityordered, priceeach, orderlinenumber, sales, orderdate, status, productline, msrp, productcode, customername, phone, addressline1, addressline2, city, state, postalcode, country, territory, contactfullname, dealsize FROM annotated WHERE bad_column IS NULL),
q AS (SELECT quantile_cont(CAST(quantityordered AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(quantityordered AS DOUBLE), 0.75) AS q3 FROM typed),
fences AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
clean AS (
    SELECT * FROM typed
    WHERE NOT coalesce((CAST(quantityordered AS DOUBLE) < (SELECT lower FROM fences) OR CAST(quantityordered AS DOUBLE) > (SELECT upper FROM fences)), false)
      AND ordernumber IS NOT NULL AND quantityordered IS NOT NULL AND priceeach IS NOT NULL AND orderlinenumber IS NOT NULL AND sales IS NOT NULL AND orderdate IS NOT NULL
)
SELECT * FROM clean
