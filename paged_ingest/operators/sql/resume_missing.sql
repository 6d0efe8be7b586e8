SELECT chunk_id, job_id, path FROM (@named_chunks@) n
WHERE NOT skip_existing OR path NOT IN (SELECT path FROM landed_files)
