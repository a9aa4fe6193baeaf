WITH RECURSIVE {{tables}},
scoped AS (SELECT *, trim(lower(nullif(channel, 'any')), (FROM white_space)) AS only_for FROM vocabulary),
-- Channels that no rule names share the rule set '*'.
carried AS (
    SELECT reel_id, channel_id, reel_name,
        if(known_as IN (SELECT only_for FROM scoped), '=' || known_as, '*') AS rule_set
    FROM memberships JOIN catalogue USING (reel_id) LEFT JOIN (
        SELECT channel_id, trim(lower(channel_name), (FROM white_space)) AS known_as FROM channels
    ) USING (channel_id)
),
rules AS (
    SELECT * FROM (SELECT DISTINCT rule_set FROM carried) JOIN scoped ON only_for IS NULL OR rule_set = '=' || only_for
),
titles AS (FROM carried),
{{tagging}}
SELECT reel_id, channel_id, label AS cartoon,
    (SELECT count(only_for) FROM scoped WHERE list_contains(rule_nos, rule_no)) AS channel_rules
FROM carried c JOIN tags t ON t.rule_set = c.rule_set AND title IS NOT DISTINCT FROM reel_name
