WITH RECURSIVE {{tables}},
load_rows AS (FROM sightings),
{{new_reels}}
SELECT run_date, cartoon, count(*) AS new_reels, count(DISTINCT channel_id) AS channels,
    coalesce(sum(views), 0)::BIGINT AS first_views
FROM unseen JOIN new_reels USING (reel_id) GROUP BY run_date, cartoon
