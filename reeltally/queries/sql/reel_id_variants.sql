WITH {{tables}},
ids AS (
    SELECT reel_id,
        regexp_extract(regexp_replace(reel_id, '^https://video\.example/shorts/', ''), '^[^&?#]*') AS base_id,
        count(DISTINCT run_date) AS runs, min(run_date) AS first_seen
    FROM sightings GROUP BY reel_id
)
SELECT reel_id, base_id, count(*) OVER (PARTITION BY base_id) AS variants, runs, first_seen
FROM ids WHERE base_id <> '' QUALIFY variants > 1
