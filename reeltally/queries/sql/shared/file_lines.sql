-- Needs text_files (path, content).
{{cp1251}},
file_bytes AS (
    SELECT path, unnest(regexp_extract_all(hex(content), '..')) AS digits,
        unnest(range(octet_length(content))) AS place
    FROM text_files
),
file_texts AS (
    SELECT path, string_split_regex(string_agg(symbol, '' ORDER BY place), '\r?\n') AS lines
    FROM file_bytes JOIN cp1251 ON code = ('0x' || digits)::INTEGER GROUP BY path
),
file_lines AS (
    SELECT *, string_split(line, ';') AS field
    FROM (SELECT path, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS line FROM file_texts)
)
