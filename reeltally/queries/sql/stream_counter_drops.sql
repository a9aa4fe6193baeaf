WITH {{tables}},
readings AS (
    SELECT reel_id, run_date, 'views' AS counter, views AS reading FROM run_sightings WHERE views >= 0
    UNION ALL
    SELECT reel_id, run_date, 'likes', likes FROM run_sightings WHERE likes >= 0
)
SELECT reel_id, run_date, counter, lag(run_date) OVER w AS previous_date, lag(reading) OVER w AS previous_value,
    reading AS current_value
FROM readings WINDOW w AS (PARTITION BY reel_id, counter ORDER BY run_date) QUALIFY current_value < previous_value
