WITH {{tables}}
SELECT channel_id, data_date, channel_name, count(*) AS reels, count(*) FILTER (date_add = data_date) AS reels_added,
    coalesce(sum(views), 0)::BIGINT AS views,
    coalesce(sum(views_delta) FILTER (delta_days > 0), 0)::BIGINT AS views_gained,
    coalesce(sum(likes_delta) FILTER (delta_days > 0), 0)::BIGINT AS likes_gained
FROM stats JOIN memberships USING (reel_id) LEFT JOIN channels USING (channel_id)
WHERE date_add <= data_date AND (date_removed IS NULL OR date_removed > data_date)
GROUP BY channel_id, data_date, channel_name
