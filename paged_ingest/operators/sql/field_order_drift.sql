WITH p AS (SELECT a.*, CAST(json_extract(body, '$.data.fields') AS VARCHAR[]) AS f
           FROM (@assembled_pages@) a WHERE kept),
z AS (SELECT p.*, first(f ORDER BY page_no) OVER (PARTITION BY run_id, chunk_id) AS f0 FROM p)
SELECT run_id, chunk_id, request_id, page_no::BIGINT AS page_no, coalesce(list_sort(f) = list_sort(f0), false) AS same_names
FROM z WHERE page_no > 0 AND f IS DISTINCT FROM f0
