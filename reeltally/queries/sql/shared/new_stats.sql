-- Needs load_rows and stored_stats. Each pass of the recursion loads one run.
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM load_rows GROUP BY run_date),
readings AS (
    SELECT reel_id, run_date, run_no, views, likes, comments, er FROM load_rows JOIN runs USING (run_date)
    QUALIFY row_number() OVER (PARTITION BY reel_id, run_date ORDER BY file_seq, row_no) = 1
),
loading AS (
    SELECT * FROM (
        SELECT *, 0::BIGINT AS run_no, '' AS change, data_date < (SELECT max(data_date) FROM stored_stats) AS stale
        FROM stored_stats QUALIFY row_number() OVER (PARTITION BY reel_id ORDER BY data_date DESC) = 1
        UNION ALL
        SELECT reel_id, run_date, views, likes, comments, er, likes, views, 0, 0, run_no, 'stat_first', false
        FROM readings ANTI JOIN stored_stats USING (reel_id)
        QUALIFY row_number() OVER (PARTITION BY reel_id ORDER BY run_no) = 1
    )
    UNION ALL
    SELECT p.reel_id, runs.run_date,
        if(r.reel_id IS NULL, p.views, r.views), if(r.reel_id IS NULL, p.likes, r.likes),
        if(r.reel_id IS NULL, p.comments, r.comments), if(r.reel_id IS NULL, p.er, r.er),
        CASE WHEN r.reel_id IS NULL THEN 0 WHEN p.stale THEN r.likes ELSE r.likes - p.likes END,
        CASE WHEN r.reel_id IS NULL THEN 0 WHEN p.stale THEN r.views ELSE r.views - p.views END,
        CASE WHEN r.reel_id IS NOT NULL AND p.stale THEN 0 ELSE runs.run_date - p.data_date END,
        CASE WHEN r.reel_id IS NULL THEN 1 WHEN p.stale THEN 0 ELSE p.removed END,
        runs.run_no,
        CASE WHEN r.reel_id IS NULL THEN 'stat_tombstone' WHEN p.stale THEN 'stat_first' ELSE 'stat_updated' END,
        false
    FROM loading p JOIN runs ON runs.run_no = p.run_no + 1
    LEFT JOIN readings r ON r.reel_id = p.reel_id AND r.run_no = runs.run_no
),
new_stats AS (SELECT * EXCLUDE (run_no, stale) FROM loading WHERE run_no > 0)
