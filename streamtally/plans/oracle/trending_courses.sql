{clicks},
placed AS (
    SELECT course_id, epoch_us("timestamp") AS arrived, CAST(epoch(strptime(time, '%Y%m%d%H%M%S')) AS BIGINT) AS logged FROM clicks
),
boards AS (
    SELECT *, unnest(range((logged // 300) * 300, logged + 3601, 300)) AS board FROM placed
),
counted AS (
    SELECT board, course_id, CAST(count(*) AS BIGINT) AS clicks FROM boards
    WHERE board > logged AND board - logged <= 3600 AND board * 1000000 > arrived GROUP BY board, course_id
)
SELECT to_timestamp(board) AS board_time, CAST(row_number() OVER (PARTITION BY board ORDER BY clicks DESC, course_id) AS INTEGER) AS place,
       course_id, clicks
FROM counted QUALIFY place <= 10
