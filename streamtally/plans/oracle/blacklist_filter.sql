WITH keyed AS (
    SELECT line_id, value, fields[1] AS day, fields[2] AS name, len(fields) >= 2 AS accepted
    FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS fields FROM visitor_lines)
),
names AS (SELECT DISTINCT name FROM blocked_names WHERE name IS NOT NULL)
SELECT line_id, value FROM keyed
WHERE accepted AND name NOT IN (SELECT name FROM names)
