WITH {{tables}},
cut AS (SELECT (FROM latest) - 14),
last_rows AS (
    SELECT * FROM stats WHERE data_date <= (FROM cut) QUALIFY data_date = max(data_date) OVER (PARTITION BY reel_id)
)
SELECT reel_id, channel_id, (FROM cut) AS as_of, date_add, data_date, views, likes, removed
FROM memberships LEFT JOIN last_rows USING (reel_id)
WHERE date_add <= (FROM cut) AND (date_removed IS NULL OR date_removed > (FROM cut))
