WITH {{tables}},
keyed AS (SELECT *, regexp_replace(lower(reel_name), '[^\pL\pN]', '', 'g') AS title_key FROM catalogue),
copies AS (
    SELECT reel_id, first_value(reel_id) OVER w AS original_reel_id, title_key,
        publish_date - first_value(publish_date) OVER w AS days_later
    FROM keyed WHERE length(title_key) >= 10
    WINDOW w AS (PARTITION BY title_key ORDER BY publish_date NULLS LAST, reel_id)
)
SELECT * FROM copies c
WHERE reel_id <> original_reel_id AND NOT EXISTS (
    FROM memberships a JOIN memberships b USING (channel_id)
    WHERE a.reel_id = c.reel_id AND b.reel_id = c.original_reel_id
)
