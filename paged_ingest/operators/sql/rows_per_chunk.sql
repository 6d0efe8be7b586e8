WITH k AS (@classified_attempts@),
latest AS (
  SELECT chunk_id, arg_max(run_id, (started_at, run_id)) AS run_id
  FROM (SELECT DISTINCT k.chunk_id, k.run_id, r.started_at FROM k LEFT JOIN runs r USING (run_id))
  GROUP BY chunk_id),
pages AS (SELECT a.* FROM (@assembled_pages@) a JOIN latest USING (chunk_id, run_id)),
req AS (
  SELECT k.chunk_id, k.run_id, k.request_id, max(CASE WHEN class IN ('ok', 'end_of_range') THEN 1 ELSE 0 END) AS done
  FROM k JOIN latest USING (chunk_id, run_id) GROUP BY ALL)
SELECT l.chunk_id,
       (SELECT any_value(api_name) FROM k WHERE k.chunk_id = l.chunk_id AND k.run_id = l.run_id) AS api_name,
       l.run_id,
       coalesce((SELECT count(*) FROM pages p WHERE p.chunk_id = l.chunk_id AND p.kept), 0) AS pages,
       coalesce((SELECT sum(n_items) FROM pages p WHERE p.chunk_id = l.chunk_id AND p.kept), 0)::BIGINT AS n_rows,
       coalesce((SELECT min(done) FROM req WHERE req.chunk_id = l.chunk_id) = 1, false) AS complete
FROM latest l
