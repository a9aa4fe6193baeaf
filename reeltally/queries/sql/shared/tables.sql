white_space AS (
    SELECT string_agg(chr(code::INTEGER), '') AS chars FROM range(1, 12289) t(code)
    WHERE code BETWEEN 9 AND 13 OR code BETWEEN 28 AND 32 OR code BETWEEN 8192 AND 8202
        OR code IN (133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
),
identified_rows AS (
    SELECT *, trim(replace(url, 'https://video.example/watch?v=', ''), (FROM white_space)) AS reel_id
    FROM export_rows
),
sightings AS (SELECT * FROM identified_rows WHERE reel_id <> ''),
run_sightings AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY reel_id, run_date ORDER BY file_seq, row_no) = 1
),
latest AS (SELECT max(data_date) FROM reel_stats),
waiting_rows AS (SELECT * FROM sightings WHERE coalesce(run_date > (FROM latest), true)),
next_run_rows AS (SELECT * FROM waiting_rows WHERE run_date = (SELECT min(run_date) FROM waiting_rows)),
stats AS (
    SELECT * FROM reel_stats
    QUALIFY row_number() OVER (
        PARTITION BY reel_id, data_date
        ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, comments DESC NULLS LAST, er DESC NULLS LAST,
            likes_delta DESC NULLS LAST, views_delta DESC NULLS LAST, delta_days DESC, removed DESC
    ) = 1
),
catalogue AS (SELECT DISTINCT * FROM reels),
labelled_stats AS (
    SELECT stats.*, coalesce(cartoon, 'none') AS cartoon, reel_name FROM stats LEFT JOIN catalogue USING (reel_id)
),
memberships AS (SELECT DISTINCT * FROM channel_reels),
channel_types AS (SELECT channel_id, rtrim(channel_type, (FROM white_space)) AS known_type FROM channels),
logged_entries AS (SELECT * REPLACE (trim(channel_id, (FROM white_space)) AS channel_id) FROM manifest_lines)
