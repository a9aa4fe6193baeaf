WITH {{tables}},
load_rows AS (FROM sightings),
stored_memberships AS (FROM channel_reels WHERE false),
{{merged_memberships}}
SELECT * EXCLUDE (added, closed) FROM merged_memberships
