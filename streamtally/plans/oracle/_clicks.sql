-- Clean course clicks, one per record; statements that begin with {clicks} build on them.
WITH rec AS (
    -- one row per record; redelivered copies are exact copies
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, "partition", "offset", "key", value, "timestamp"
    FROM log_records
),
decoded AS (
    -- UTF-8 text; bytes that can never start a sequence become U+FFFD
    SELECT *,
           CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE (SELECT decode(unhex(array_to_string(list_transform(range(1, len(t) + 1), lambda k: CASE WHEN regexp_full_match(t[k], 'a|b[pqr]|cr[pqr]|d[pqr][pqr]|e[pq][pqr]|f[qr][pqr][pqr]|g[pqr][pqr][pqr]|hp[pqr][pqr]') THEN substr(hex(value), CAST(2 * coalesce(list_sum(list_transform(t[1:k - 1], lambda u: len(u))), 0) + 1 AS BIGINT), 2 * len(t[k])) ELSE 'EFBFBD' END), ''))) FROM (SELECT regexp_extract_all(array_to_string(list_transform(range(0, octet_length(value)), lambda i: CASE WHEN substr(hex(value), 2 * i + 1, 2) <= '7F' THEN 'a' WHEN substr(hex(value), 2 * i + 1, 2) <= '8F' THEN 'p' WHEN substr(hex(value), 2 * i + 1, 2) <= '9F' THEN 'q' WHEN substr(hex(value), 2 * i + 1, 2) <= 'BF' THEN 'r' WHEN substr(hex(value), 2 * i + 1, 2) <= 'C1' THEN 'x' WHEN substr(hex(value), 2 * i + 1, 2) <= 'DF' THEN 'b' WHEN substr(hex(value), 2 * i + 1, 2) = 'E0' THEN 'c' WHEN substr(hex(value), 2 * i + 1, 2) = 'ED' THEN 'e' WHEN substr(hex(value), 2 * i + 1, 2) <= 'EF' THEN 'd' WHEN substr(hex(value), 2 * i + 1, 2) = 'F0' THEN 'f' WHEN substr(hex(value), 2 * i + 1, 2) <= 'F3' THEN 'g' WHEN substr(hex(value), 2 * i + 1, 2) = 'F4' THEN 'h' ELSE 'x' END), ''), 'a|b[pqr]|cr[pqr]|d[pqr][pqr]|e[pq][pqr]|f[qr][pqr][pqr]|g[pqr][pqr][pqr]|hp[pqr][pqr]|cr|d[pqr]|e[pq]|f[qr][pqr]|f[qr]|g[pqr][pqr]|g[pqr]|hp[pqr]|hp|.') AS t)) END AS line
    FROM rec
),
split AS (
    SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields
    FROM decoded
),
parsed AS (
    SELECT *,
           fields[1] AS ip,
           fields[5] AS referer,
           string_split(regexp_replace(fields[3], ' +$', ''), ' ')[2] AS path,
           CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+')
                THEN TRY_CAST(fields[4] AS INTEGER) END AS status_code,
           coalesce(regexp_full_match(fields[2],
                        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                    AND try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok
    FROM split
),
with_course AS (
    SELECT *,
           CASE WHEN time_ok THEN replace(replace(replace(fields[2], '-', ''), ' ', ''), ':', '') END AS time,
           CASE WHEN NOT starts_with(path, '/class') THEN 0
                ELSE TRY_CAST(regexp_extract(string_split(path, '/')[3], '^([+-]?[0-9]+)[.][^.]*$', 1) AS INTEGER)
           END AS course_id
    FROM parsed
),
classified AS (
    SELECT *,
           CASE WHEN line IS NULL THEN 'null_value'
                WHEN len(fields) < 5 THEN 'too_few_fields'
                WHEN path IS NULL THEN 'no_path'
                WHEN status_code IS NULL THEN 'bad_status'
                WHEN NOT time_ok THEN 'bad_time'
                WHEN course_id IS NULL THEN 'bad_course_id'
           END AS reason
    FROM with_course
),
clicks AS (
    SELECT *,
           substr(time, 1, 8) AS day,
           regexp_extract(replace(referer, '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1) AS host,
           to_timestamp((epoch_us("timestamp") // 30000000) * 30) AS batch_start
    FROM classified
    WHERE reason IS NULL AND course_id <> 0
)
