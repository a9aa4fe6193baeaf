WITH {{tables}},
marked AS (
    SELECT *, delta_days > 0 AND data_date < date_trunc('week', max(data_date) OVER () - 28) AS folds FROM stats
)
SELECT * EXCLUDE (folds), 1 AS source_rows FROM marked WHERE NOT folds
UNION ALL
SELECT reel_id, data_date, views, likes, comments, er, sum(likes_delta) OVER w, sum(views_delta) OVER w,
    sum(delta_days) OVER w, removed, count(*) OVER w
FROM marked WHERE folds
WINDOW w AS (PARTITION BY reel_id, date_trunc('week', data_date))
QUALIFY data_date = max(data_date) OVER w
