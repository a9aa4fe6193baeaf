WITH {{tables}},
{{manifest_entries}}
SELECT * FROM manifest_entries
