WITH k AS (SELECT * FROM (@assembled_pages@) a WHERE kept AND req_offset IS NOT NULL),
e AS (SELECT k.*, coalesce(lag(req_offset + n_items) OVER (PARTITION BY run_id, chunk_id
        ORDER BY req_offset NULLS FIRST, request_id), 0) AS expected FROM k)
SELECT run_id, chunk_id, request_id, expected AS gap_start, req_offset AS gap_end,
       req_offset - expected AS rows_missing
FROM e WHERE req_offset > expected
