WITH {{tables}},
late_rows AS (
    SELECT reel_id, run_date AS data_date, views, likes, comments, er, 0::BIGINT AS removed, true AS late
    FROM run_sightings WHERE run_date < (FROM latest)
),
merged AS (
    SELECT *, false AS late FROM stats SEMI JOIN late_rows USING (reel_id)
    ANTI JOIN late_rows AS same_date USING (reel_id, data_date)
    UNION ALL BY NAME FROM late_rows
),
neighbours AS (
    SELECT *, late OR coalesce(lag(late) OVER w, false) AS mend, lag(data_date) OVER w AS previous_date,
        lag(views) OVER w AS previous_views, lag(likes) OVER w AS previous_likes
    FROM merged WINDOW w AS (PARTITION BY reel_id ORDER BY data_date)
)
SELECT reel_id, data_date, views, likes, comments, er,
    CASE WHEN NOT mend THEN likes_delta WHEN previous_date IS NULL THEN likes ELSE likes - previous_likes END
        AS likes_delta,
    CASE WHEN NOT mend THEN views_delta WHEN previous_date IS NULL THEN views ELSE views - previous_views END
        AS views_delta,
    if(mend, coalesce(data_date - previous_date, 0), delta_days) AS delta_days, removed, late
FROM neighbours
