WITH RECURSIVE {{tables}},
load_rows AS (FROM sightings),
{{new_reels}}
SELECT * FROM new_reels
