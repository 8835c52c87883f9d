WITH per_key AS (
    SELECT writer, batch_id, counter, row_key, count(*) AS n
    FROM counter_increments GROUP BY writer, batch_id, counter, row_key
)
SELECT writer, batch_id, CAST(max(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS keys
FROM per_key GROUP BY writer, batch_id HAVING max(n) >= 2
