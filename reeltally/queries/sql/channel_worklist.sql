WITH {{tables}},
collected AS (
    SELECT channel_id, max(run_date) AS last_collected FROM logged_entries
    WHERE flag = 'OK' AND path <> 'none' GROUP BY channel_id
),
active AS (SELECT * REPLACE (rtrim(url, (FROM white_space)) AS url) FROM channels WHERE flag_closed = 0)
SELECT channel_id, url, channel_name, channel_type, last_collected,
    (
        SELECT count(DISTINCT run_date) FROM logged_entries e
        WHERE e.channel_id = a.channel_id AND coalesce(run_date > last_collected, true)
    ) AS runs_lost,
    row_number() OVER (ORDER BY last_collected NULLS FIRST, channel_id) AS position
FROM active a LEFT JOIN collected USING (channel_id) WHERE url <> ''
