WITH RECURSIVE {{tables}},
{{tagged_catalogue}}
SELECT reel_id, coalesce(array_to_string(t.keywords, '|'), '') AS keywords,
    coalesce(array_to_string(t.projects, '|'), '') AS projects, len(t.projects) AS project_count, rest
FROM tagged_catalogue t
