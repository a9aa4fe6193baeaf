WITH ids AS (
    SELECT reel_id, coalesce(nullif(
        regexp_extract(regexp_replace(reel_id, '^https://video\.example/shorts/', ''), '^[^&?#]*'), ''), reel_id) AS base
    FROM (SELECT reel_id FROM reels UNION SELECT reel_id FROM channel_reels UNION SELECT reel_id FROM reel_stats)
),
affected AS (SELECT * FROM ids QUALIFY bool_or(reel_id <> base) OVER (PARTITION BY base)),
kept AS (
    SELECT * FROM reel_stats JOIN affected USING (reel_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY base, data_date ORDER BY removed, views DESC, likes DESC, comments DESC,
        er DESC, likes_delta DESC, views_delta DESC, delta_days DESC)
)
SELECT 'reels' AS table_name, base AS reel_id, publish_date, reel_name, cartoon, cartoon_collection, url, text
FROM reels r JOIN affected USING (reel_id)
QUALIFY 1 = row_number() OVER (PARTITION BY base ORDER BY r.reel_id <> base, r.reel_id)
UNION ALL BY NAME
SELECT 'channel_reels' AS table_name, base AS reel_id, channel_id, min(date_add) AS date_add,
    first(date_removed ORDER BY date_removed DESC NULLS FIRST) AS date_removed
FROM channel_reels JOIN affected USING (reel_id) GROUP BY base, channel_id
UNION ALL BY NAME
SELECT 'reel_stats' AS table_name, base AS reel_id, data_date, views, likes, comments, er,
    coalesce(likes - lag(likes, 1, 0) OVER w, k.likes_delta) AS likes_delta,
    coalesce(views - lag(views, 1, 0) OVER w, k.views_delta) AS views_delta,
    coalesce(data_date - lag(data_date) OVER w, 0) AS delta_days, removed
FROM kept k WINDOW w AS (PARTITION BY base ORDER BY data_date)
