WITH {{tables}},
{{successes}},
text_files AS (FROM channel_list_files),
{{file_lines}},
listed AS (
    SELECT path AS list_path, line_no, field[1] AS channel_name, rtrim(field[3], (FROM white_space)) AS url,
        rtrim(field[4], (FROM white_space)) AS channel_type
    FROM file_lines WHERE len(field) >= 4
),
ids AS (SELECT rtrim(url, (FROM white_space)) AS known_url, min(channel_id) AS channel_id FROM channels GROUP BY 1)
SELECT list_path, line_no, l.url, if(s.path IS NULL, 'failed', 'OK') AS flag, coalesce(s.path, 'none') AS path,
    channel_name, channel_type, channel_id
FROM listed l LEFT JOIN ids ON known_url = l.url LEFT JOIN successes s ON s.url = known_url
