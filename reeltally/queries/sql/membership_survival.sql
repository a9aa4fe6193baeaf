WITH {{tables}},
durations AS (
    SELECT coalesce(known_type, 'none') AS channel_type, date_removed,
        coalesce(date_removed, (SELECT greatest(max(date_add), max(date_removed)) FROM memberships)) - date_add
            AS duration_days
    FROM memberships LEFT JOIN channel_types USING (channel_id)
),
steps AS (
    SELECT channel_type, duration_days,
        (SELECT count(*) FROM durations o WHERE o.channel_type = d.channel_type AND o.duration_days >= d.duration_days)
            AS at_risk,
        count(date_removed) AS closed, count(*) - count(date_removed) AS still_open
    FROM durations d WHERE duration_days >= 0 GROUP BY channel_type, duration_days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY channel_type ORDER BY duration_days) AS survival FROM steps
