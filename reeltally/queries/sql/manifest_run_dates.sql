WITH {{tables}},
{{manifest_entries}},
sections AS (
    SELECT manifest_path, section_no, count(*) AS entries, count(w.path) AS files_found,
        min(modified_at)::DATE AS first_file_date, max(modified_at)::DATE AS run_date
    FROM entry_workbooks LEFT JOIN workbook_files w ON w.path = workbook AND flag = 'OK' GROUP BY ALL
)
SELECT *, if(run_date IS NULL, NULL, dense_rank() OVER (ORDER BY run_date NULLS LAST)) AS run_no FROM sections
