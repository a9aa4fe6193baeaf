WITH {{tables}},
{{successes}},
active AS (SELECT * REPLACE (rtrim(url, (FROM white_space)) AS url) FROM channels WHERE flag_closed = 0)
SELECT channel_id, a.url, if(s.path IS NULL, 'failed', 'OK') AS flag, coalesce(s.path, 'none') AS path,
    channel_name, channel_type, (SELECT count(*) FROM downloads d WHERE d.url = a.url) AS attempts
FROM active a LEFT JOIN successes s ON s.url = a.url
