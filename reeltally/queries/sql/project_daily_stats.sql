WITH {{tables}},
credited AS (
    SELECT stats.*, CASE WHEN cartoon IS NULL THEN ['none'] WHEN cartoon_collection = 'none' THEN [cartoon]
        ELSE list_distinct(string_split(cartoon_collection, '|')) END AS projects
    FROM stats LEFT JOIN catalogue USING (reel_id)
)
SELECT project, data_date, count(*) AS reels, count(*) FILTER (removed = 1) AS flagged_reels,
    coalesce(sum(views), 0)::BIGINT AS views,
    coalesce(sum(views_delta) FILTER (delta_days > 0), 0)::BIGINT AS views_gained,
    coalesce(sum(likes_delta) FILTER (delta_days > 0), 0)::BIGINT AS likes_gained,
    coalesce(sum(views_delta / len(projects)) FILTER (delta_days > 0), 0) AS shared_views_gained
FROM (SELECT *, unnest(projects) AS project FROM credited) GROUP BY project, data_date
