WITH {{tables}},
outcomes AS (
    SELECT channel_id, run_date, bool_or(flag = 'OK' AND path <> 'none') AS got FROM logged_entries GROUP BY ALL
),
lost AS (
    SELECT *, (
        SELECT min(g.run_date) FROM outcomes g WHERE g.got AND g.channel_id = o.channel_id AND g.run_date > o.run_date
    ) AS recovered_on
    FROM outcomes o WHERE NOT got
)
SELECT channel_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS runs, recovered_on
FROM lost GROUP BY channel_id, recovered_on HAVING count(*) >= 2
