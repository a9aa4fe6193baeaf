WITH {{tables}},
homes AS (
    SELECT reel_id, known_type FROM memberships LEFT JOIN channel_types USING (channel_id)
    QUALIFY row_number() OVER (PARTITION BY reel_id ORDER BY date_add, channel_id) = 1
),
levels AS (
    SELECT *, unnest(['both', 'type', 'cartoon', 'month']) AS level FROM labelled_stats LEFT JOIN homes USING (reel_id)
)
SELECT date_trunc('month', data_date)::DATE AS month_start, level,
    if(level IN ('both', 'type'), coalesce(known_type, 'none'), '*') AS channel_type,
    if(level IN ('both', 'cartoon'), cartoon, '*') AS cartoon, count(DISTINCT reel_id) AS reels,
    coalesce(sum(views_delta) FILTER (delta_days > 0), 0)::BIGINT AS views_gained,
    coalesce(sum(likes_delta) FILTER (delta_days > 0), 0)::BIGINT AS likes_gained
FROM levels GROUP BY 1, 2, 3, 4
