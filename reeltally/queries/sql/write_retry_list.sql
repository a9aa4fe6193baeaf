WITH {{tables}},
{{cp1251}},
deciding AS (
    SELECT * FROM logged_entries WHERE run_date = (SELECT max(run_date) FROM manifest_lines)
    QUALIFY file_seq = max(file_seq) OVER (PARTITION BY channel_id)
),
cells AS (
    SELECT channel_id, file_seq, unnest(range(4)) AS place,
        unnest([rtrim(channel_name, (FROM white_space)), url, url, channel_type]) AS cell
    FROM deciding WHERE flag = 'failed'
)
SELECT row_number() OVER (ORDER BY file_seq) AS line_no, channel_id,
    string_agg(regexp_replace(coalesce(cell, ''), (FROM unfit), '?', 'g') || ';', '' ORDER BY place) AS line
FROM cells GROUP BY channel_id, file_seq
