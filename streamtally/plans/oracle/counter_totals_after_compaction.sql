WITH deltas AS (
    -- each (writer, batch_id, counter, row_key) once: replays add nothing
    SELECT writer, batch_id, counter, row_key, any_value(delta) AS delta
    FROM counter_increments GROUP BY writer, batch_id, counter, row_key
)
SELECT counter, row_key, CAST(coalesce(sum(delta) FILTER (batch_id % 2 = 0), 0) AS BIGINT) AS compacted_count,
       CAST(coalesce(sum(delta) FILTER (batch_id % 2 <> 0), 0) AS BIGINT) AS later_count, CAST(sum(delta) AS BIGINT) AS click_count
FROM deltas GROUP BY counter, row_key
