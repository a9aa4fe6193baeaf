WITH {{draft_rules}}
SELECT * FROM draft_rules
