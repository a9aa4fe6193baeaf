WITH RECURSIVE {{tables}},
origins AS (
    FROM memberships QUALIFY row_number() OVER (PARTITION BY reel_id ORDER BY date_add, channel_id) = 1
),
edges AS (
    SELECT m.channel_id AS taker, o.channel_id AS origin, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY m.channel_id) AS share
    FROM memberships m JOIN origins o ON o.reel_id = m.reel_id AND m.date_add > o.date_add
    GROUP BY m.channel_id, o.channel_id
),
nodes AS (SELECT channel_id, count(*) OVER () AS n FROM memberships GROUP BY channel_id),
scores AS (
    SELECT 0 AS iteration, channel_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, s.channel_id, n, 0.15::DOUBLE / n + 0.85::DOUBLE * (
        coalesce(received, 0) + sum(if(s.channel_id IN (SELECT taker FROM edges), 0, score)) OVER () / n
    )
    FROM scores s LEFT JOIN (
        SELECT origin, sum(score * share) AS received FROM scores JOIN edges ON taker = channel_id GROUP BY origin
    ) ON origin = s.channel_id
    WHERE iteration < 20
)
SELECT channel_id, (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE origin = channel_id) AS reels_taken, score
FROM scores WHERE iteration = 20
