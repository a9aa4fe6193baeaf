WITH {{tables}},
rates AS (
    SELECT reel_id, data_date, views_delta, views_delta // delta_days AS daily_views
    FROM stats WHERE removed = 0 AND delta_days > 0 AND views_delta >= 0
)
SELECT *, quantile_disc(daily_views, 0.5) OVER w AS usual_daily_views FROM rates
WINDOW w AS (PARTITION BY reel_id ORDER BY data_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 5 AND daily_views >= 20 AND daily_views > 5 * usual_daily_views
