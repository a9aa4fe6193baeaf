WITH {{tables}},
load_rows AS (FROM next_run_rows),
stored_memberships AS (FROM memberships),
{{intervals}}
SELECT * FROM memberships WHERE date_removed IS NOT NULL
UNION ALL
SELECT reel_id, channel_id, date_add, date_removed FROM intervals
