WITH toks AS (
    SELECT line_id, CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM text_lines
)
SELECT line_id, CAST(i AS INTEGER) AS pos, t[i] AS word
FROM (SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks)
