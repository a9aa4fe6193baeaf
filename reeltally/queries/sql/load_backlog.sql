WITH RECURSIVE {{tables}},
load_rows AS (FROM waiting_rows),
{{load}}
SELECT run_date,
    count(*) FILTER (change = 'reel_added') AS reels_added,
    count(*) FILTER (change = 'membership_added') AS memberships_added,
    count(*) FILTER (change = 'membership_closed') AS memberships_closed,
    count(*) FILTER (change = 'stat_first') AS stats_first,
    count(*) FILTER (change = 'stat_updated') AS stats_updated,
    count(*) FILTER (change = 'stat_tombstone') AS stats_tombstones,
    (SELECT coalesce(sum(s.views_delta), 0)::BIGINT FROM new_stats s WHERE data_date = c.run_date) AS views_delta,
    (
        SELECT count(*) FROM manifest_lines m
        WHERE m.run_date = c.run_date AND file_seq NOT IN (SELECT file_seq FROM export_rows)
    ) AS files_without_rows
FROM changes c GROUP BY run_date
