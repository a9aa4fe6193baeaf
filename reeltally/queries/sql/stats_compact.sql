WITH {{tables}}
SELECT * FROM stats
JOIN (SELECT reel_id, data_date, count(*) AS copies FROM reel_stats GROUP BY ALL) USING (reel_id, data_date)
JOIN (
    SELECT reel_id, data_date, count(*) AS variants FROM (SELECT DISTINCT * FROM reel_stats) GROUP BY ALL
) USING (reel_id, data_date)
