SELECT topic, "partition",
       CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(count(*) AS BIGINT) AS deliveries,
       min("offset") AS first_offset,
       max("offset") AS last_offset
FROM log_records GROUP BY topic, "partition"
