WITH RECURSIVE {{tables}},
load_rows AS (FROM next_run_rows),
{{load}}
SELECT * FROM changes
