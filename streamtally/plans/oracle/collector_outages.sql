WITH events AS (
    SELECT DISTINCT headers['host'] AS host, CAST(headers['timestamp'] AS BIGINT) AS moment FROM agent_events
    WHERE headers['host'] IS NOT NULL AND regexp_full_match(headers['timestamp'], '[0-9]{1,14}')
),
steps AS (
    SELECT host, moment AS since, lead(moment) OVER (PARTITION BY host ORDER BY moment) AS until FROM events
),
silences AS (
    SELECT * FROM steps WHERE coalesce(until, (SELECT max(moment) FROM events)) - since >= 600000
)
SELECT host, make_timestamp(since * 1000) AS silent_from, make_timestamp(until * 1000) AS silent_to,
       (SELECT count(DISTINCT e.host) FROM events e WHERE e.host <> s.host AND e.moment > s.since AND (s.until IS NULL OR e.moment < s.until)) AS others
FROM silences s
