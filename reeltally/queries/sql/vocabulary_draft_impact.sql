WITH RECURSIVE {{tables}},
{{draft_rules}},
rules AS (SELECT '' AS rule_set, * FROM vocabulary UNION ALL FROM draft_rules),
titles AS (
    SELECT unnest((SELECT list(path) FROM vocabulary_files)) AS rule_set, reel_name FROM catalogue
    UNION ALL SELECT '', reel_name FROM catalogue
),
{{tagging}}
SELECT draft.rule_set AS path, now.label AS current_label, draft.label AS draft_label, count(*) AS reels
FROM catalogue
JOIN tags now ON now.title IS NOT DISTINCT FROM reel_name AND now.rule_set = ''
JOIN tags draft ON draft.title IS NOT DISTINCT FROM reel_name AND draft.rule_set <> ''
GROUP BY ALL
