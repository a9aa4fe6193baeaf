WITH {{tables}},
last_rows AS (FROM labelled_stats QUALIFY data_date = max(data_date) OVER (PARTITION BY reel_id))
SELECT cartoon, count(*) AS reels, median(views::DOUBLE) AS median_views,
    1000 * sum(likes) / sum(views) FILTER (likes IS NOT NULL) AS likes_per_1000,
    1000 * sum(comments) / sum(views) FILTER (comments IS NOT NULL) AS comments_per_1000,
    avg(er) AS mean_er, max(views) / sum(views) AS top_reel_share
FROM last_rows WHERE views > 0 GROUP BY cartoon
