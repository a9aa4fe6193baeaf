WITH {{tables}},
files AS (SELECT file_seq, run_date, channel_id, list(DISTINCT reel_id) AS listed FROM sightings GROUP BY ALL),
neighbours AS (
    SELECT *, lag(listed) OVER w AS earlier, lead(listed) OVER w AS later
    FROM files WINDOW w AS (PARTITION BY channel_id ORDER BY run_date, file_seq)
),
flagged AS (
    SELECT *, list_filter(earlier, lambda reel: NOT list_contains(listed, reel)) AS lost
    FROM neighbours WHERE len(earlier) >= 4 AND 2 * len(listed) < len(earlier)
)
SELECT file_seq, run_date, channel_id, len(listed) AS reels, len(earlier) AS previous_reels, len(lost) AS reels_lost,
    if(later IS NULL, NULL, len(list_intersect(lost, later))) AS reels_back
FROM flagged
