WITH {{tables}}
SELECT reel_id, (FROM latest) AS data_date, views, likes, comments, er, 0::BIGINT AS likes_delta,
    0::BIGINT AS views_delta, (FROM latest) - s.data_date AS delta_days, 1::BIGINT AS removed
FROM stats s
QUALIFY s.data_date = max(s.data_date) OVER (PARTITION BY reel_id) AND s.data_date < (FROM latest)
