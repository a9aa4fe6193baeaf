WITH {{tables}},
checked AS (
    SELECT reel_id, data_date, s.likes_delta AS old_likes_delta, s.views_delta AS old_views_delta,
        s.delta_days AS old_delta_days,
        coalesce(likes - lag(likes, 1, 0) OVER w, s.likes_delta) AS likes_delta,
        coalesce(views - lag(views, 1, 0) OVER w, s.views_delta) AS views_delta,
        coalesce(data_date - lag(data_date) OVER w, 0) AS delta_days
    FROM stats s WINDOW w AS (PARTITION BY reel_id ORDER BY data_date)
)
SELECT * FROM checked
WHERE likes_delta IS DISTINCT FROM old_likes_delta OR views_delta IS DISTINCT FROM old_views_delta
    OR delta_days <> old_delta_days
