{clicks},
pieces AS (
    SELECT course_id, host, string_split(substr(referer, instr(referer, '?') + 1), '&') AS pieces
    FROM clicks WHERE host <> '' AND contains(referer, '?')
),
terms AS (
    SELECT course_id, host, list_filter(pieces, lambda x: contains(x, '=') AND x[instr(x, '=') + 1:] <> ''
        AND x[:instr(x, '=') - 1] IN ('wd', 'query', 'q', 'p', 'kw'))[1] AS piece
    FROM pieces
)
SELECT course_id, piece[instr(piece, '=') + 1:] AS term, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM terms WHERE piece IS NOT NULL GROUP BY ALL
