WITH c AS (SELECT DISTINCT ON (chunk_id) *, list_sort(list_transform(params, lambda e: [e.key, e.value]))::VARCHAR AS s FROM chunks),
k AS (SELECT job_id, s, arg_min(chunk_id, (created_at, chunk_id)) AS keep_chunk_id FROM c GROUP BY job_id, s)
SELECT c.chunk_id, c.job_id, k.keep_chunk_id FROM c JOIN k USING (job_id, s) WHERE c.chunk_id <> k.keep_chunk_id
