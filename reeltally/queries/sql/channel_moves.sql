WITH {{tables}}
SELECT a.reel_id, a.channel_id AS from_channel_id, b.channel_id AS to_channel_id, a.date_removed AS left_on,
    b.date_add AS arrived_on, b.date_add - a.date_removed AS gap_days
FROM memberships a JOIN memberships b ON b.reel_id = a.reel_id AND b.channel_id <> a.channel_id
    AND b.date_add > a.date_add AND b.date_add - a.date_removed BETWEEN 0 AND 14
QUALIFY row_number() OVER (PARTITION BY a.reel_id, a.channel_id ORDER BY b.date_add, b.channel_id) = 1
