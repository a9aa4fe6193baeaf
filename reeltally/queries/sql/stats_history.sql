WITH RECURSIVE {{tables}},
load_rows AS (FROM sightings),
stored_stats AS (FROM reel_stats WHERE false),
{{new_stats}}
SELECT * EXCLUDE (change), (change = 'stat_tombstone')::BIGINT AS removed_repaired FROM new_stats
