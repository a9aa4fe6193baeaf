WITH {{tables}},
marked AS (
    SELECT *, flag = 'OK' AND EXISTS (
        FROM logged_entries f
        WHERE f.run_date = e.run_date AND f.channel_id = e.channel_id AND f.flag = 'failed' AND f.file_seq < e.file_seq
    ) AS recovers
    FROM logged_entries e
)
SELECT run_date, count(*) AS entries, count(*) FILTER (flag = 'OK') AS ok, count(*) FILTER (flag = 'failed') AS failed,
    count(*) FILTER (flag = 'OK' AND path = 'none') AS ok_without_path, count(DISTINCT channel_id) AS channels,
    count(DISTINCT channel_id) - count(DISTINCT channel_id) FILTER (flag = 'OK') AS channels_without_ok,
    count(DISTINCT channel_id) FILTER (recovers) AS channels_recovered
FROM marked GROUP BY run_date
