WITH tokens AS (
    SELECT line_id, arrived, unnest(CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM text_lines
)
, per_batch AS (
    SELECT to_timestamp((epoch_us(arrived) // 5000000) * 5) AS batch_start, word, count(*) AS n FROM tokens GROUP BY 1, 2
)
SELECT batch_start, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM per_batch
