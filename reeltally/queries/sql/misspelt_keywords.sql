WITH words AS (
    SELECT DISTINCT reel_id, unnest(regexp_extract_all(lower(reel_name), '\pL+')) AS word
    FROM reels WHERE cartoon = 'none'
),
-- DuckDB's edit distance counts bytes, so the edits are spelt out: head and tail around each place.
edits AS (
    SELECT *, left(keyword, place) AS head, substr(keyword, place + 1) AS tail, substr(keyword, place + 2) AS short_tail
    FROM (
        SELECT *, unnest(range(length(keyword) + 1)) AS place
        FROM vocabulary WHERE regexp_full_match(keyword, '\pL{5,}')
    )
),
near_misses AS (
    SELECT word, rule_no, keyword, project FROM (SELECT DISTINCT word FROM words) JOIN edits
        ON starts_with(word, head) AND NOT contains(word, keyword) AND (
            length(word) = length(keyword) + 1 AND ends_with(word, tail)
            OR length(word) = length(keyword) AND ends_with(word, short_tail)
            OR word = head || short_tail
        )
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY rule_no) = 1
)
SELECT reel_id, word, rule_no, keyword, project FROM words JOIN near_misses USING (word)
