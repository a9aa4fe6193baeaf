-- Needs load_rows: the sightings to load.
files AS (
    SELECT *, row_number() OVER (ORDER BY run_date, file_seq) AS turn
    FROM (SELECT DISTINCT run_date, file_seq, channel_id FROM load_rows)
),
listings AS (SELECT DISTINCT reel_id, files.* FROM load_rows JOIN files USING (file_seq))
