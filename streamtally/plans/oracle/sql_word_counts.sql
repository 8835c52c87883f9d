WITH tokens AS (
    SELECT line_id, arrived, unnest(CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM text_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS total FROM tokens GROUP BY word
