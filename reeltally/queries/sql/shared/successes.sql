successes AS (
    SELECT url, coalesce(replace(path, '\', '/'), 'none') AS path FROM downloads WHERE succeeded
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt_id) = 1
)
