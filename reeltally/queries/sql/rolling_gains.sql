WITH {{tables}},
pairs AS (
    SELECT reel_id, s.data_date, s.data_date - e.data_date AS age, if(e.delta_days > 0, e.views_delta, 0) AS gain
    FROM stats s JOIN stats e USING (reel_id)
)
SELECT reel_id, data_date, coalesce(sum(gain) FILTER (age BETWEEN 0 AND 6), 0)::BIGINT AS gained_7d,
    coalesce(sum(gain) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS gained_previous_7d,
    coalesce(sum(gain) FILTER (age BETWEEN 0 AND 27), 0)::BIGINT AS gained_28d,
    if(gained_previous_7d > 0, gained_7d / gained_previous_7d, NULL) AS momentum
FROM pairs GROUP BY reel_id, data_date
