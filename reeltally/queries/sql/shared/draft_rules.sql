draft_lines AS (
    SELECT path, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS line
    FROM (SELECT path, string_split_regex(decode(content), '\r?\n') AS lines FROM vocabulary_files)
),
draft_fields AS (
    SELECT path, line_no, list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda raw: if(regexp_full_match(raw, '".*"'), replace(raw[2:-2], '""', '"'), raw)
    ) AS field
    FROM draft_lines WHERE line_no > 1
),
draft_rules AS (
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) AS rule_no, field[1] AS keyword,
        field[2] AS project, nullif(field[3], '') AS channel
    FROM draft_fields WHERE field[1] <> '' AND field[2] <> ''
)
