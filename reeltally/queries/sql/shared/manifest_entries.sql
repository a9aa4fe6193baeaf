text_files AS (FROM manifest_files),
{{file_lines}},
manifest_entries AS (
    SELECT path AS manifest_path, line_no,
        count(*) FILTER (starts_with(line, '+++')) OVER (PARTITION BY file_lines.path ORDER BY line_no) AS section_no,
        nullif(field[1], '') AS url, nullif(field[2], '') AS flag, nullif(replace(field[3], '\', '/'), '') AS path,
        nullif(field[4], '') AS channel_name, nullif(field[5], '') AS channel_type,
        nullif(trim(field[6], (FROM white_space)), '') AS channel_id
    FROM file_lines QUALIFY len(field) = 7 AND NOT starts_with(line, '+++')
),
entry_workbooks AS (
    SELECT *, regexp_replace(manifest_path, '[^/]*$', '') || regexp_replace(path, '^\./', '') AS workbook
    FROM manifest_entries
)
