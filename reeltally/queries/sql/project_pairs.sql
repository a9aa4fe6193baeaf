WITH {{tables}},
bundles AS (FROM catalogue WHERE cartoon_collection <> 'none'),
members AS (
    SELECT *, count(*) OVER (PARTITION BY project) AS holding
    FROM (SELECT DISTINCT reel_id, unnest(string_split(cartoon_collection, '|')) AS project FROM bundles)
    WHERE project <> ''
)
SELECT a.project AS project_a, b.project AS project_b, count(*) AS compilations, a.holding AS compilations_a,
    b.holding AS compilations_b, count(*) * (SELECT count(*) FROM bundles) / (a.holding * b.holding) AS lift
FROM members a JOIN members b ON a.reel_id = b.reel_id AND a.project < b.project
GROUP BY a.project, b.project, a.holding, b.holding
