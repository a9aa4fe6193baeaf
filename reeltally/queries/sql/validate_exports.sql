WITH {{tables}},
checked AS (
    SELECT file_seq, row_no, run_date, channel_id, [
        if(coalesce(reel_id, '') = '', 'no_id', NULL),
        if(regexp_matches(reel_id, '[^A-Za-z0-9_-]'), 'odd_id', NULL),
        if(reel_id <> '' AND row_no > min(row_no) OVER (PARTITION BY file_seq, reel_id), 'repeat_in_file', NULL),
        if(views IS NULL, 'no_views', NULL),
        if(views < 0 OR likes < 0 OR comments < 0, 'negative_counter', NULL),
        if(coalesce(text, '') = '', 'no_text', NULL),
        if(text <> '' AND text NOT LIKE '[%]%', 'no_title', NULL),
        if(strftime(try_strptime(published, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = published
            AND published >= '0001', NULL, 'bad_date')
    ] AS reasons
    FROM (SELECT DISTINCT * FROM identified_rows)
)
SELECT * FROM (SELECT file_seq, row_no, unnest(reasons) AS reason, run_date, channel_id FROM checked)
WHERE reason IS NOT NULL
