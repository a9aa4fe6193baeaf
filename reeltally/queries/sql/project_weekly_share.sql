WITH {{tables}},
weekly AS (
    SELECT date_trunc('week', data_date)::DATE AS week_start, cartoon, sum(views_delta)::BIGINT AS views_gained
    FROM labelled_stats WHERE delta_days > 0 AND views_delta IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, views_gained / nullif(sum(views_gained) OVER (PARTITION BY week_start), 0) AS share,
        rank() OVER (PARTITION BY week_start ORDER BY views_gained DESC) AS position
    FROM weekly
)
SELECT r.*, p.position AS previous_position, p.views_gained AS previous_gained
FROM ranked r LEFT JOIN ranked p ON p.cartoon = r.cartoon AND p.week_start = r.week_start - 7
