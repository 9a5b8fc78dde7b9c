-- load_segment_lookup: reference statement of the report, DuckDB dialect.
SELECT segment, scores FROM segment_score
