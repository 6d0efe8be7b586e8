SELECT path, bytes, modified_at,
       EXISTS (SELECT 1 FROM jobs j WHERE j.output_dir IS NOT NULL AND starts_with(l.path, j.output_dir || '/')) AS under_job
FROM landed_files l WHERE path NOT IN (SELECT path FROM (@named_chunks@) n)
