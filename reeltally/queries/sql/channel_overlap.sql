WITH {{tables}},
sized AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS carried FROM memberships)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_reels, a.carried AS reels_a,
    b.carried AS reels_b, count(*) / (a.carried + b.carried - count(*)) AS jaccard,
    count(*) FILTER (a.date_add < b.date_add) AS a_first, count(*) FILTER (b.date_add < a.date_add) AS b_first
FROM sized a JOIN sized b ON a.reel_id = b.reel_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.carried, b.carried
