-- Needs load_rows: the sightings to load.
unseen AS (
    SELECT *, regexp_replace(text, '[^\pL\pN\pZ\t\x0B\f\r\x1C-\x1F\x{85}\[\]":.,/]', '', 'g') AS cleaned,
        substr(split_part(cleaned, ']', 1), 2) || left(cleaned, 0) AS reel_name
    FROM load_rows ANTI JOIN reels USING (reel_id)
    QUALIFY row_number() OVER (PARTITION BY reel_id ORDER BY run_date, file_seq, row_no) = 1
),
rules AS (SELECT '' AS rule_set, * FROM vocabulary),
titles AS (SELECT '' AS rule_set, reel_name FROM unseen),
{{tagging}},
new_reels AS (
    SELECT reel_id,
        CASE WHEN strftime(try_strptime(published, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = published
            AND published >= '0001' THEN try_cast(left(published, 10) AS DATE) END AS publish_date,
        reel_name, label AS cartoon, collection AS cartoon_collection, url, cleaned AS text,
        run_date AS first_seen, channel_id AS first_channel_id
    FROM unseen JOIN tags ON title IS NOT DISTINCT FROM reel_name
)
