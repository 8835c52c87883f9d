{clicks},
days AS (
    SELECT day, course_id, CAST(strptime(day, '%Y%m%d') AS DATE) AS date, CAST(count(*) AS BIGINT) AS clicks,
           CAST(count(DISTINCT ip) AS BIGINT) AS visitors, CAST(count(*) FILTER (status_code >= 400) AS BIGINT) AS failed,
           CAST(count(*) FILTER (host <> '') AS BIGINT) AS referred
    FROM clicks GROUP BY day, course_id
)
SELECT d.day, d.course_id, d.clicks, d.visitors, d.failed, d.referred,
       CAST(rank() OVER (PARTITION BY d.day ORDER BY d.clicks DESC) AS INTEGER) AS day_rank,
       coalesce(p.clicks, 0) AS previous_clicks
FROM days d LEFT JOIN days p ON p.course_id = d.course_id AND p.date = d.date - 1
