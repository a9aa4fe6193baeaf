WITH {{tables}},
{{cp1251}},
active AS (SELECT channel_id, coalesce(rtrim(url, (FROM white_space)), '') AS url FROM channels WHERE flag_closed = 0)
SELECT DISTINCT channel_id, 'unregistered' AS problem FROM export_rows ANTI JOIN channels USING (channel_id)
UNION ALL SELECT channel_id, 'unknown_state' FROM channels WHERE flag_closed IS NULL
UNION ALL SELECT channel_id, 'closed_but_delivering'
    FROM channels SEMI JOIN export_rows USING (channel_id) WHERE flag_closed <> 0
UNION ALL SELECT channel_id, 'no_url' FROM active WHERE url = ''
UNION ALL SELECT channel_id, 'shared_url' FROM active WHERE url <> '' QUALIFY count(*) OVER (PARTITION BY url) > 1
UNION ALL SELECT channel_id, 'garbled_in_manifests'
    FROM channels WHERE regexp_matches(concat(channel_name, channel_type), (FROM unfit))
