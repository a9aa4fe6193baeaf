-- Needs rules (rule_set, rule_no, keyword, project) and titles (rule_set, reel_name).
rule_steps AS (
    SELECT *, row_number() OVER (PARTITION BY rule_set ORDER BY rule_no) AS step FROM rules WHERE keyword <> ''
),
-- Each pass applies the first remaining rule that occurs in what is left of the title.
folding AS (
    SELECT DISTINCT rule_set, reel_name, 0::BIGINT AS step, lower(reel_name) AS rest,
        []::BIGINT[] AS rule_nos, []::VARCHAR[] AS keywords, []::VARCHAR[] AS projects
    FROM titles
    UNION ALL
    SELECT f.rule_set, f.reel_name, r.step, replace(f.rest, r.keyword, ''),
        list_append(f.rule_nos, r.rule_no), list_append(f.keywords, r.keyword), list_append(f.projects, r.project)
    FROM folding f JOIN rule_steps r ON r.rule_set = f.rule_set AND r.step > f.step AND contains(f.rest, r.keyword)
    QUALIFY row_number() OVER (PARTITION BY f.rule_set, f.reel_name ORDER BY r.step) = 1
),
folded AS (
    SELECT * REPLACE (list_sort(list_distinct(projects)) AS projects) FROM folding
    QUALIFY row_number() OVER (PARTITION BY rule_set, reel_name ORDER BY step DESC) = 1
),
tags AS (
    SELECT * EXCLUDE (reel_name), reel_name AS title,
        CASE len(projects) WHEN 0 THEN 'none' WHEN 1 THEN projects[1] ELSE 'сборник' END AS label,
        CASE WHEN len(projects) > 1 THEN array_to_string(projects, '|') ELSE 'none' END AS collection
    FROM folded
)
