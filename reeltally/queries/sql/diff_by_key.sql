WITH {{tables}},
listed AS (
    SELECT * FROM next_run_rows
    QUALIFY row_number() OVER (PARTITION BY channel_id, reel_id ORDER BY file_seq, row_no) = 1
),
kept AS (SELECT * FROM memberships SEMI JOIN listed USING (channel_id))
SELECT channel_id, reel_id,
    CASE WHEN date_add IS NULL THEN 'left_only' WHEN file_seq IS NULL THEN 'right_only' ELSE 'both' END AS side,
    views, date_add, date_removed
FROM listed FULL JOIN kept USING (channel_id, reel_id)
