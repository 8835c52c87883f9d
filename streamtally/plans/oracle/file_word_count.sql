WITH tokens AS (
    SELECT line_id, arrived, unnest(CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM text_lines
)
SELECT to_timestamp((epoch_us(arrived) // 5000000) * 5) AS batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM tokens GROUP BY 1, 2
