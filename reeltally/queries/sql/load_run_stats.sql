WITH RECURSIVE {{tables}},
load_rows AS (FROM next_run_rows),
stored_stats AS (FROM stats),
{{new_stats}}
SELECT * EXCLUDE (change) FROM new_stats
