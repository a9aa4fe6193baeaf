WITH {{tables}},
load_rows AS (FROM next_run_rows),
stored_memberships AS (FROM memberships),
{{merged_memberships}}
SELECT * EXCLUDE (added, closed) FROM merged_memberships
