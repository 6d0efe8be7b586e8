SELECT n.chunk_id, n.job_id, n.chunk_index, n.path,
       CASE WHEN r.chunk_id IS NULL THEN 'pending' WHEN r.complete THEN 'written' ELSE 'failed' END AS status,
       CASE WHEN r.chunk_id IS NULL THEN 0 WHEN r.complete THEN r.n_rows END::BIGINT AS n_rows
FROM (@named_chunks@) n LEFT JOIN (@rows_per_chunk@) r USING (chunk_id)
