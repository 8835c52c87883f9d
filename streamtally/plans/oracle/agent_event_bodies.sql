SELECT landed, regexp_replace(CASE WHEN body IS NULL THEN NULL WHEN try(decode(body)) IS NOT NULL THEN decode(body) ELSE (SELECT decode(unhex(array_to_string(list_transform(range(1, len(t) + 1), lambda k: CASE WHEN regexp_full_match(t[k], 'a|b[pqr]|cr[pqr]|d[pqr][pqr]|e[pq][pqr]|f[qr][pqr][pqr]|g[pqr][pqr][pqr]|hp[pqr][pqr]') THEN substr(hex(body), CAST(2 * coalesce(list_sum(list_transform(t[1:k - 1], lambda u: len(u))), 0) + 1 AS BIGINT), 2 * len(t[k])) ELSE 'EFBFBD' END), ''))) FROM (SELECT regexp_extract_all(array_to_string(list_transform(range(0, octet_length(body)), lambda i: CASE WHEN substr(hex(body), 2 * i + 1, 2) <= '7F' THEN 'a' WHEN substr(hex(body), 2 * i + 1, 2) <= '8F' THEN 'p' WHEN substr(hex(body), 2 * i + 1, 2) <= '9F' THEN 'q' WHEN substr(hex(body), 2 * i + 1, 2) <= 'BF' THEN 'r' WHEN substr(hex(body), 2 * i + 1, 2) <= 'C1' THEN 'x' WHEN substr(hex(body), 2 * i + 1, 2) <= 'DF' THEN 'b' WHEN substr(hex(body), 2 * i + 1, 2) = 'E0' THEN 'c' WHEN substr(hex(body), 2 * i + 1, 2) = 'ED' THEN 'e' WHEN substr(hex(body), 2 * i + 1, 2) <= 'EF' THEN 'd' WHEN substr(hex(body), 2 * i + 1, 2) = 'F0' THEN 'f' WHEN substr(hex(body), 2 * i + 1, 2) <= 'F3' THEN 'g' WHEN substr(hex(body), 2 * i + 1, 2) = 'F4' THEN 'h' ELSE 'x' END), ''), 'a|b[pqr]|cr[pqr]|d[pqr][pqr]|e[pq][pqr]|f[qr][pqr][pqr]|g[pqr][pqr][pqr]|hp[pqr][pqr]|cr|d[pqr]|e[pq]|f[qr][pqr]|f[qr]|g[pqr][pqr]|g[pqr]|hp[pqr]|hp|.') AS t)) END,
                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
FROM agent_events
