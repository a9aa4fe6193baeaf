-- Needs load_rows and stored_memberships. Listings with the same next miss form one interval.
{{listings}},
held AS (
    SELECT reel_id, channel_id, date_add AS since, 0 AS turn FROM stored_memberships WHERE date_removed IS NULL
    UNION ALL
    SELECT reel_id, channel_id, run_date, turn FROM listings
),
absences AS (
    SELECT * FROM (SELECT DISTINCT reel_id, channel_id FROM held) JOIN files USING (channel_id)
    ANTI JOIN listings USING (reel_id, turn)
),
intervals AS (
    SELECT h.reel_id, h.channel_id, arg_min(h.since, h.turn) AS date_add, a.run_date AS date_removed,
        min(h.turn) AS first_turn, count(*) AS files
    FROM held h ASOF LEFT JOIN absences a ON a.reel_id = h.reel_id AND a.channel_id = h.channel_id AND a.turn > h.turn
    GROUP BY h.reel_id, h.channel_id, a.turn, a.run_date
)
