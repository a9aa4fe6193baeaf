WITH {{tables}}
SELECT data_date, cartoon,
    row_number() OVER (PARTITION BY data_date, cartoon ORDER BY views_delta / delta_days DESC, reel_id) AS position,
    reel_id, reel_name, views_delta, views_delta / delta_days AS views_per_day
FROM labelled_stats WHERE delta_days > 0 AND views_delta > 0 QUALIFY position <= 10
