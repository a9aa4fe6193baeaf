WITH RECURSIVE {{tables}},
carried AS (SELECT reel_id, channel_id FROM sightings UNION SELECT reel_id, channel_id FROM channel_reels),
links AS (SELECT DISTINCT a.channel_id AS one, b.channel_id AS other FROM carried a JOIN carried b USING (reel_id)),
reached AS (
    SELECT one AS start, one AS channel_id FROM links
    UNION
    SELECT start, other FROM reached JOIN links ON one = channel_id AND other > start
),
networks AS (SELECT channel_id, min(start) AS network_id FROM reached GROUP BY channel_id)
SELECT * FROM networks JOIN (
    SELECT network_id, count(DISTINCT channel_id) AS network_channels, count(DISTINCT reel_id) AS network_reels
    FROM carried JOIN networks USING (channel_id) GROUP BY network_id
) USING (network_id)
