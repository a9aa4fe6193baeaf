WITH {{tables}},
seen AS (FROM stats WHERE removed = 0 AND views IS NOT NULL),
targets AS (SELECT *, publish_date + age_days AS target FROM (SELECT *, unnest([7, 14, 28]) AS age_days FROM catalogue))
SELECT t.reel_id, age_days::BIGINT AS age_days, cartoon, b.data_date AS before_date, a.data_date AS after_date,
    b.views + coalesce((a.views - b.views) * (target - b.data_date) / nullif(a.data_date - b.data_date, 0), 0) AS views
FROM targets t
ASOF JOIN seen b ON b.reel_id = t.reel_id AND b.data_date <= target
ASOF JOIN seen a ON a.reel_id = t.reel_id AND a.data_date >= target
