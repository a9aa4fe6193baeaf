WITH {{tables}},
points AS (
    SELECT cartoon, reel_id, ln(data_date - publish_date) AS log_age, ln(views_delta / delta_days) AS log_rate
    FROM stats JOIN catalogue USING (reel_id)
    WHERE removed = 0 AND delta_days > 0 AND views_delta > 0 AND data_date > publish_date
),
centred AS (
    SELECT cartoon, reel_id, log_age - avg(log_age) OVER reel AS x, log_rate - avg(log_rate) OVER reel AS y
    FROM points WINDOW reel AS (PARTITION BY reel_id)
),
sloped AS (
    SELECT *, sum(x * y) OVER same_label / nullif(sum(x * x) OVER same_label, 0) AS b
    FROM centred WINDOW same_label AS (PARTITION BY cartoon)
),
fits AS (
    SELECT cartoon, count(*) AS observations, count(DISTINCT reel_id) AS reels, min(b) AS b,
        sqrt(avg((y - b * x) ** 2)) AS spread
    FROM sloped GROUP BY cartoon
)
SELECT cartoon, observations, reels, if(abs(b) < 1e-9, 0, b) AS slope, if(spread < 1e-9, 0, spread) AS rmse
FROM fits WHERE observations >= 10 AND observations > reels
