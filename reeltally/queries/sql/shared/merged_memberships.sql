-- Needs load_rows and stored_memberships.
{{listings}},
known_pairs AS (
    SELECT *, 0 AS turn FROM stored_memberships
    UNION ALL
    SELECT reel_id, channel_id, min(run_date), NULL, min(turn)
    FROM listings ANTI JOIN stored_memberships USING (reel_id, channel_id) GROUP BY reel_id, channel_id
),
misses AS (
    SELECT p.reel_id, f.turn, f.run_date
    FROM known_pairs p JOIN files f ON f.channel_id = p.channel_id AND f.turn > p.turn
    WHERE NOT EXISTS (FROM listings l WHERE l.reel_id = p.reel_id AND l.turn = f.turn)
),
merged_memberships AS (
    SELECT p.reel_id, p.channel_id, p.date_add, coalesce(p.date_removed, min(m.run_date)) AS date_removed,
        p.turn > 0 AS added, p.date_removed IS NULL AND count(m.turn) > 0 AS closed
    FROM known_pairs p LEFT JOIN misses m ON m.reel_id = p.reel_id AND m.turn > p.turn
    GROUP BY p.reel_id, p.channel_id, p.date_add, p.date_removed, p.turn
)
