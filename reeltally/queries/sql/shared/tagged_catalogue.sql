rules AS (SELECT '' AS rule_set, * FROM vocabulary),
titles AS (SELECT '' AS rule_set, reel_name FROM catalogue),
{{tagging}},
tagged_catalogue AS (SELECT * FROM catalogue JOIN tags ON title IS NOT DISTINCT FROM reel_name)
