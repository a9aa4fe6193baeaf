WITH {{tables}},
carriers AS (
    SELECT reel_id, string_agg(channel_id, '|' ORDER BY channel_id) AS open_channels
    FROM memberships WHERE date_removed IS NULL GROUP BY reel_id
)
SELECT reel_id, data_date, views, likes, comments, er, removed, data_date < (FROM latest) AS stale, reel_name, cartoon,
    open_channels
FROM stats LEFT JOIN catalogue USING (reel_id) LEFT JOIN carriers USING (reel_id)
QUALIFY data_date = max(data_date) OVER (PARTITION BY reel_id)
