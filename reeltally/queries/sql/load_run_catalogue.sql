WITH RECURSIVE {{tables}},
load_rows AS (FROM next_run_rows),
{{new_reels}}
SELECT * EXCLUDE (first_seen, first_channel_id) FROM new_reels
