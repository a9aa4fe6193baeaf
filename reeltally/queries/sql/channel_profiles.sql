WITH {{tables}},
carried AS (FROM memberships JOIN catalogue USING (reel_id)),
main AS (
    SELECT channel_id, cartoon AS main_project FROM carried WHERE cartoon NOT IN ('none', 'сборник')
    GROUP BY channel_id, cartoon QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, cartoon) = 1
),
gaps AS (
    SELECT channel_id, publish_date - lag(publish_date) OVER (PARTITION BY channel_id ORDER BY publish_date) AS gap
    FROM carried WHERE publish_date IS NOT NULL GROUP BY channel_id, publish_date
),
rhythm AS (
    SELECT channel_id, median(gap::DOUBLE) AS median_gap_days, max(gap) AS longest_gap_days FROM gaps GROUP BY ALL
)
SELECT channel_id, count(reel_id) AS reels, count(reel_id) FILTER (date_removed IS NULL) AS open_reels,
    count(*) FILTER (cartoon = 'сборник') AS compilations, main_project, max(publish_date) AS last_published,
    median_gap_days, longest_gap_days
FROM channels LEFT JOIN carried USING (channel_id) LEFT JOIN main USING (channel_id) LEFT JOIN rhythm USING (channel_id)
GROUP BY ALL
