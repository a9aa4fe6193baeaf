WITH {{tables}},
titled AS (
    SELECT reel_id, run_date,
        substr(split_part(regexp_replace(text, '[^\pL\pN\pZ\t\x0B\f\r\x1C-\x1F\x{85}\[\]":.,/]', '', 'g'), ']', 1), 2)
            AS reel_name
    FROM run_sightings WHERE text IS NOT NULL
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY reel_id ORDER BY run_date)
        - row_number() OVER (PARTITION BY reel_id, reel_name ORDER BY run_date) AS stretch
    FROM titled
),
versions AS (
    SELECT reel_id, reel_name, stretch, min(run_date) AS valid_from, count(*) AS runs FROM stretches GROUP BY ALL
)
SELECT reel_id, row_number() OVER w AS version_no, reel_name, valid_from, lead(valid_from) OVER w AS valid_to,
    runs AS sightings
FROM versions WINDOW w AS (PARTITION BY reel_id ORDER BY valid_from) QUALIFY count(*) OVER (PARTITION BY reel_id) > 1
