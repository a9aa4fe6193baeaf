WITH words AS (
    SELECT DISTINCT reel_id, cartoon = 'none' AS untagged, unnest(regexp_extract_all(lower(reel_name), '\pL+')) AS word
    FROM reels
),
counted AS (
    SELECT word, count(*) FILTER (untagged) AS untagged_reels, count(*) FILTER (NOT untagged) AS tagged_reels,
        min(reel_id) FILTER (untagged) AS example_reel_id
    FROM words WHERE length(word) >= 4 GROUP BY word
)
SELECT *, row_number() OVER (ORDER BY untagged_reels DESC, word) AS position
FROM counted WHERE untagged_reels >= 2 AND untagged_reels >= 4 * tagged_reels
