WITH {{tables}},
{{cp1251}},
cells AS (
    SELECT run_date, file_seq, unnest(range(6)) AS place,
        unnest([rtrim(url, (FROM white_space)), flag, path, channel_name, channel_type, channel_id]) AS cell
    FROM manifest_lines
),
lines AS (
    SELECT run_date, file_seq,
        string_agg(regexp_replace(coalesce(cell, ''), (FROM unfit), '?', 'g') || ';', '' ORDER BY place) AS line
    FROM cells GROUP BY run_date, file_seq
    UNION ALL
    SELECT DISTINCT run_date, NULL, '+++;+;+;+;' FROM manifest_lines
)
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY file_seq NULLS FIRST) AS line_no, line,
    length(line) AS size_bytes
FROM lines
