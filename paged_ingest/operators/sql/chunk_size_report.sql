WITH s AS (SELECT r.*, c.job_id FROM (@rows_per_chunk@) r
           JOIN (SELECT DISTINCT ON (chunk_id) chunk_id, job_id FROM chunks) c USING (chunk_id))
SELECT job_id, count(*) AS chunks, count(*) FILTER (WHERE complete) AS complete_chunks,
       sum(n_rows)::BIGINT AS rows, max(n_rows)::BIGINT AS max_rows, avg(n_rows) AS mean_rows,
       CASE WHEN sum(n_rows) > 0 THEN max(n_rows) / sum(n_rows) END AS top_share
FROM s GROUP BY job_id
