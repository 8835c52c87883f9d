WITH latest AS (
    SELECT row_key, max_by(value, seq) AS raw
    FROM cell_puts WHERE family = 'info' AND qualifier = 'click_count'
    GROUP BY row_key
)
SELECT row_key, raw,
       CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END AS click_count
FROM latest
