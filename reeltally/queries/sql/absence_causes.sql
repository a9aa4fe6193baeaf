WITH {{tables}},
runs AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date FROM sightings GROUP BY run_date),
vanished AS (
    SELECT reel_id, next_date,
        EXISTS (FROM sightings o WHERE o.channel_id = s.channel_id AND o.run_date = next_date) AS has_rows,
        EXISTS (FROM logged_entries e WHERE e.channel_id = s.channel_id AND e.run_date = next_date) AS has_entry
    FROM sightings s JOIN runs USING (run_date)
    WHERE next_date IS NOT NULL AND NOT EXISTS (FROM sightings o WHERE o.reel_id = s.reel_id AND o.run_date = next_date)
)
SELECT reel_id, next_date AS run_date,
    CASE WHEN bool_or(NOT has_rows AND has_entry) THEN 'download_failed'
        WHEN bool_or(NOT has_rows) THEN 'not_collected' ELSE 'removed' END AS cause,
    (SELECT min(o.run_date) FROM sightings o WHERE o.reel_id = v.reel_id AND o.run_date > next_date) AS back_on
FROM vanished v GROUP BY reel_id, next_date
