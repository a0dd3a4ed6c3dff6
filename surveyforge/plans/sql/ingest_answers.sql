SELECT * FROM @_ingest_reason@ r
