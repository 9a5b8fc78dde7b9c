-- duplicate_users: reference statement of the report, DuckDB dialect.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST, state ASC NULLS FIRST, street_address ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, traffic_source ASC NULLS FIRST, created_at ASC NULLS FIRST) AS INTEGER) AS stt
    FROM users
)
SELECT * FROM numbered WHERE stt > 1
