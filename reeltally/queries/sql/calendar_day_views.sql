WITH {{tables}}
SELECT cartoon, data_date - days_back::INTEGER AS calendar_day, sum(views_delta / delta_days) AS views_gained,
    count(*) AS covering_rows
FROM (SELECT *, unnest(range(delta_days)) AS days_back FROM labelled_stats WHERE views_delta IS NOT NULL)
GROUP BY ALL
