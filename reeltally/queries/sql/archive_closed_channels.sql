WITH moved AS (
    SELECT reel_id, count(*) FILTER (flag_closed <> 0) AS membership_rows,
        count(DISTINCT channel_id) FILTER (coalesce(flag_closed, 0) = 0) AS channels_left
    FROM channel_reels LEFT JOIN channels USING (channel_id)
    GROUP BY reel_id HAVING membership_rows > 0
)
SELECT reel_id, channels_left = 0 AS retired, membership_rows,
    (SELECT count(*) FROM reels r WHERE r.reel_id = m.reel_id AND channels_left = 0) AS catalogue_rows,
    (SELECT count(*) FROM reel_stats s WHERE s.reel_id = m.reel_id AND channels_left = 0) AS stats_rows,
    (SELECT max(data_date) FROM reel_stats s WHERE s.reel_id = m.reel_id AND channels_left = 0) AS last_date,
    channels_left
FROM moved m
