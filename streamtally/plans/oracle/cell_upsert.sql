SELECT row_key, family, qualifier, max_by(value, seq) AS value
FROM cell_puts GROUP BY row_key, family, qualifier
