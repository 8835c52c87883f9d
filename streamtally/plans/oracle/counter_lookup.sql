WITH deltas AS (
    -- each (writer, batch_id, counter, row_key) once: replays add nothing
    SELECT writer, batch_id, counter, row_key, any_value(delta) AS delta
    FROM counter_increments GROUP BY writer, batch_id, counter, row_key
),
totals AS (
    SELECT counter, row_key, CAST(sum(delta) AS BIGINT) AS click_count
    FROM deltas GROUP BY counter, row_key
)
SELECT k.lookup_id, k.counter, k.row_key, CAST(coalesce(t.click_count, 0) AS BIGINT) AS click_count
FROM key_lookups k LEFT JOIN totals t ON k.counter = t.counter AND k.row_key = t.row_key
