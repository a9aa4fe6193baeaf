WITH {{tables}}
SELECT reel_id, run_date, kept.views AS loaded_views, min(s.views) AS lowest_views, max(s.views) AS highest_views,
    max(s.views) - kept.views AS shortfall
FROM run_sightings kept JOIN sightings s USING (reel_id, run_date) WHERE s.views IS NOT NULL
GROUP BY reel_id, run_date, kept.views HAVING bool_or(s.views IS DISTINCT FROM kept.views)
