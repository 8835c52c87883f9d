{clicks},
counts AS (
    SELECT day, CAST(date_diff('day', CAST(strptime(day, '%Y%m%d') AS DATE), CAST("timestamp" AS DATE)) AS INTEGER) AS days_late,
           CAST(count(*) AS BIGINT) AS arrived
    FROM clicks GROUP BY ALL
)
SELECT day, days_late, arrived, CAST(sum(arrived) OVER (PARTITION BY day ORDER BY days_late) AS BIGINT) AS arrived_so_far,
       CAST(sum(arrived) OVER (PARTITION BY day ORDER BY days_late) AS DOUBLE) / sum(arrived) OVER (PARTITION BY day) AS share
FROM counts
