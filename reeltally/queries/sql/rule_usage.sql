WITH RECURSIVE {{tables}},
{{tagged_catalogue}},
meetings AS (
    SELECT rule_no, list_contains(rule_nos, rule_no) AS fires, contains(lower(reel_name), keyword) AS holds
    FROM vocabulary JOIN tagged_catalogue
        ON keyword <> '' AND (list_contains(rule_nos, rule_no) OR contains(lower(reel_name), keyword))
)
SELECT rule_no, keyword, project, count(*) FILTER (fires) AS fired, count(*) FILTER (NOT fires) AS hidden,
    count(*) FILTER (NOT holds) AS spliced,
    CASE WHEN fired > 0 THEN 'used' WHEN hidden > 0 THEN 'hidden'
        WHEN keyword = '' OR keyword <> lower(keyword)
            OR regexp_matches(keyword, '[^\pL\pN\pZ\t-\r\x1C-\x1F\x{85}\[\]":.,/]') THEN 'dead'
        ELSE 'unused' END AS verdict
FROM vocabulary LEFT JOIN meetings USING (rule_no) GROUP BY rule_no, keyword, project
