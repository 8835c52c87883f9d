WITH files AS (
    SELECT file_name, min(line_id) AS first_id, CAST(count(*) AS BIGINT) AS lines,
           list({'line_no': line_no, 'value': value} ORDER BY line_no, value) AS content
    FROM text_lines GROUP BY file_name
),
placed AS (
    SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY first_id) AS original_file FROM files
)
SELECT file_name, original_file, lines FROM placed WHERE file_name <> original_file
