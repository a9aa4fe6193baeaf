WITH {{tables}}
SELECT reel_id, channel_id, date_removed, min(run_date) AS listed_from, max(run_date) AS listed_to,
    count(DISTINCT run_date) AS runs
FROM memberships JOIN sightings USING (reel_id, channel_id) WHERE run_date > date_removed GROUP BY ALL
