-- Needs load_rows, and applies them to the stored tables.
stored_memberships AS (FROM memberships),
stored_stats AS (FROM stats),
{{new_reels}},
{{merged_memberships}},
{{new_stats}},
changes AS (
    SELECT 'reel_added' AS change, reel_id, 'none' AS channel_id, first_seen AS run_date FROM new_reels
    UNION ALL SELECT 'membership_added', reel_id, channel_id, date_add FROM merged_memberships WHERE added
    UNION ALL SELECT 'membership_closed', reel_id, channel_id, date_removed FROM merged_memberships WHERE closed
    UNION ALL SELECT change, reel_id, 'none', data_date FROM new_stats
),
described_stats AS (
    SELECT s.* EXCLUDE (change), reel_name, cartoon,
        (SELECT count(*) - count(date_removed) FROM merged_memberships m WHERE m.reel_id = s.reel_id) AS open_channels,
        (SELECT count(date_removed) FROM merged_memberships m WHERE m.reel_id = s.reel_id) AS closed_channels
    FROM new_stats s LEFT JOIN (
        SELECT reel_id, reel_name, cartoon FROM catalogue UNION ALL SELECT reel_id, reel_name, cartoon FROM new_reels
    ) USING (reel_id)
)
