WITH {{tables}}
SELECT reel_id, min(run_date) OVER reel AS first_seen, run_date AS last_seen, channel_id, views, likes, comments, er,
    max(views) OVER reel AS peak_views, max(run_date) OVER () - run_date > 14 AS vanished
FROM sightings WINDOW reel AS (PARTITION BY reel_id)
QUALIFY row_number() OVER (PARTITION BY reel_id ORDER BY run_date DESC, file_seq, row_no) = 1
