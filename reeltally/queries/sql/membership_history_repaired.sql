WITH {{tables}},
load_rows AS (FROM sightings),
stored_memberships AS (FROM channel_reels WHERE false),
{{intervals}}
SELECT reel_id, channel_id, row_number() OVER (PARTITION BY reel_id, channel_id ORDER BY first_turn) AS interval_no,
    date_add, date_removed, files
FROM intervals
