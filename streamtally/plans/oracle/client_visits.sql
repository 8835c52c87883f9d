{clicks},
timed AS (
    SELECT *, strptime(time, '%Y%m%d%H%M%S') AS clicked,
           row_number() OVER (PARTITION BY ip ORDER BY time, topic, "partition", "offset") AS place
    FROM clicks
),
paused AS (
    SELECT *, coalesce(clicked - lag(clicked) OVER (PARTITION BY ip ORDER BY place) >= INTERVAL 30 MINUTE, true) AS starts FROM timed
),
numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY place) AS visit FROM paused
)
SELECT ip, min(clicked) AS visit_start, max(clicked) AS visit_end, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT course_id) AS BIGINT) AS courses, arg_min(course_id, place) AS entry_course_id,
       arg_min(host, place) AS entry_host
FROM numbered GROUP BY ip, visit
