WITH deltas AS (
    -- each (writer, batch_id, counter, row_key) once: replays add nothing
    SELECT writer, batch_id, counter, row_key, any_value(delta) AS delta
    FROM counter_increments GROUP BY writer, batch_id, counter, row_key
),
totals AS (
    SELECT counter, row_key, CAST(sum(delta) AS BIGINT) AS click_count, CAST(count(*) AS BIGINT) AS batches
    FROM deltas GROUP BY counter, row_key
)
SELECT counter, row_key, click_count, batches FROM totals
