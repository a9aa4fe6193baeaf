WITH {{tables}}
SELECT e.file_seq, e.run_date, e.channel_id, if(count(row_no) > 0, 'arrived', 'overdue') AS status,
    count(DISTINCT row_no) AS sheet_rows, (epoch_us(min(landed_at)) - epoch_us(logged_at)) // 1000000 AS wait_seconds
FROM logged_entries e
LEFT JOIN export_rows r ON r.file_seq = e.file_seq AND landed_at BETWEEN logged_at AND logged_at + INTERVAL 24 HOUR
WHERE flag = 'OK' GROUP BY e.file_seq, e.run_date, e.channel_id, logged_at
