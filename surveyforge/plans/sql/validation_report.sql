SELECT phase, coalesce(reason, 'valid') AS reason, count(*) AS n_rows
FROM @_ingest_reason@ r
GROUP BY phase, coalesce(reason, 'valid')
