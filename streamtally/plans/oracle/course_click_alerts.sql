{clicks},
counted AS (
    SELECT CAST(strptime(day, '%Y%m%d') AS DATE) AS date, course_id, count(*) AS clicks FROM clicks GROUP BY ALL
),
dates AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM counted
),
days AS (
    SELECT d.date, c.course_id, coalesce(n.clicks, 0) AS clicks
    FROM dates d CROSS JOIN (SELECT DISTINCT course_id FROM counted) c LEFT JOIN counted n ON n.date = d.date AND n.course_id = c.course_id
),
usual AS (
    SELECT d.date, d.course_id, d.clicks, median(w.clicks) AS usual
    FROM days d JOIN days w ON w.course_id = d.course_id AND w.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY ALL HAVING count(*) = 7
),
spread AS (
    SELECT u.date, u.course_id, u.clicks, u.usual, median(abs(w.clicks - u.usual)) AS spread
    FROM usual u JOIN days w ON w.course_id = u.course_id AND w.date BETWEEN u.date - 7 AND u.date - 1 GROUP BY ALL
)
SELECT strftime(date, '%Y%m%d') AS day, course_id, CAST(clicks AS BIGINT) AS clicks, CAST(usual AS BIGINT) AS usual, CAST(spread AS BIGINT) AS spread
FROM spread WHERE abs(clicks - usual) >= 5 AND abs(clicks - usual) > 3 * spread
