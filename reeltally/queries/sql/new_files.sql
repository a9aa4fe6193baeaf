WITH {{tables}},
{{manifest_entries}}
SELECT path, modified_at, octet_length(content) AS size_bytes FROM workbook_files w
WHERE ends_with(path, '.xlsx') AND NOT EXISTS (FROM entry_workbooks WHERE workbook = w.path)
