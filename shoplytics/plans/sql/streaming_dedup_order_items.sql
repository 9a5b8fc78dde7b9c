-- streaming_dedup_order_items: once all input is processed the stream equals the batch report, DuckDB dialect.
SELECT DISTINCT * FROM order_item
