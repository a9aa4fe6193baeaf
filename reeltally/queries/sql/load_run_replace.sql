WITH RECURSIVE {{tables}},
attempt AS (
    WITH RECURSIVE load_rows AS (FROM next_run_rows WHERE landed_at < run_date + INTERVAL 12 HOUR),
    stored_stats AS (FROM stats),
    {{new_stats}}
    SELECT * EXCLUDE (change) FROM new_stats
),
load_rows AS (FROM next_run_rows),
{{load}},
different AS (SELECT * EXCLUDE (change) FROM new_stats EXCEPT FROM attempt)
SELECT * EXCLUDE (reel_name, cartoon, open_channels, closed_channels),
    reel_id IN (SELECT reel_id FROM different) AS changed, open_channels
FROM described_stats
