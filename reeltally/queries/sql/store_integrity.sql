WITH {{tables}},
ids AS (SELECT reel_id FROM reels UNION SELECT reel_id FROM channel_reels UNION SELECT reel_id FROM reel_stats),
expected_dates AS (
    SELECT reel_id, data_date FROM (SELECT reel_id, min(data_date) AS first_date FROM reel_stats GROUP BY reel_id)
    JOIN (SELECT DISTINCT data_date FROM reel_stats) ON data_date > first_date
)
SELECT reel_id, 'not_in_catalogue' AS problem, 1::BIGINT AS cases FROM ids ANTI JOIN reels USING (reel_id)
UNION ALL SELECT reel_id, 'no_membership', 1 FROM ids ANTI JOIN channel_reels USING (reel_id)
UNION ALL SELECT reel_id, 'no_statistics', 1 FROM ids ANTI JOIN reel_stats USING (reel_id)
UNION ALL SELECT reel_id, 'repeated_in_catalogue', count(*) FROM reels GROUP BY reel_id HAVING count(*) > 1
UNION ALL SELECT reel_id, 'repeated_membership', count(*)
    FROM (SELECT reel_id FROM channel_reels GROUP BY reel_id, channel_id HAVING count(*) > 1) GROUP BY reel_id
UNION ALL SELECT reel_id, 'empty_interval', count(*) FROM memberships WHERE date_removed <= date_add GROUP BY reel_id
UNION ALL SELECT reel_id, 'repeated_date', count(*)
    FROM (SELECT reel_id FROM reel_stats GROUP BY reel_id, data_date HAVING count(*) > 1) GROUP BY reel_id
UNION ALL SELECT reel_id, 'skipped_date', count(*)
    FROM expected_dates ANTI JOIN reel_stats USING (reel_id, data_date) GROUP BY reel_id
