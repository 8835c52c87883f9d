WITH tokens AS (
    SELECT line_id, arrived, unnest(CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM text_lines
)
, counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word, CAST(n AS BIGINT) AS est_count
FROM counts WHERE n >= 0.001 * (SELECT sum(n) FROM counts)
