WITH {{tables}}
SELECT date_trunc('hour', landed_at) AS hour_start, coalesce(known_type, 'none') AS channel_type,
    count(DISTINCT file_seq) AS files, count(*) AS sheet_rows, count(*) FILTER (landed_at::DATE > run_date) AS late_rows
FROM (SELECT DISTINCT * FROM export_rows) LEFT JOIN channel_types USING (channel_id) GROUP BY ALL
