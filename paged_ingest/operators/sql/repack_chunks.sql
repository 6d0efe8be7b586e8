WITH RECURSIVE c AS (
  SELECT m.chunk_id, m.job_id, l.page_size, CASE WHEN r.complete THEN r.n_rows END AS n_rows,
         list_filter(m.merged, lambda e: e.key = 'ts_code')[1].value AS code,
         len(list_filter(m.merged, lambda e: e.key IN ('limit', 'offset') AND e.value IS NOT NULL)) = 0 AS whole,
         list_sort(list_transform(list_filter(m.merged, lambda e: e.key <> 'ts_code'), lambda e: [e.key, e.value]))::VARCHAR AS others
  FROM (@merged_chunks@) m JOIN (@resolve_limits@) l USING (chunk_id) LEFT JOIN (@rows_per_chunk@) r USING (chunk_id)
  WHERE m.chunk_id NOT IN (SELECT chunk_id FROM (@duplicate_chunks@))),
o AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY job_id, others ORDER BY code, chunk_id) AS no
  FROM c WHERE whole AND n_rows IS NOT NULL AND code <> ''),
f AS (
  SELECT chunk_id, job_id, others, no, n_rows AS held, chunk_id AS head FROM o WHERE no = 1
  UNION ALL
  SELECT o.chunk_id, o.job_id, o.others, o.no,
         CASE WHEN page_size = 0 OR held + o.n_rows <= page_size THEN held + o.n_rows ELSE o.n_rows END,
         CASE WHEN page_size = 0 OR held + o.n_rows <= page_size THEN head ELSE o.chunk_id END
  FROM f JOIN o ON o.job_id = f.job_id AND o.others = f.others AND o.no = f.no + 1)
SELECT min(c.chunk_id) AS chunk_id, min(c.job_id) AS job_id,
       CASE WHEN count(code) > 0 THEN
         array_to_string(list_sort(list_distinct(list_filter(flatten(list(string_split(code, ','))), lambda x: x <> ''))), ',') END AS codes,
       count(*) AS n_chunks, sum(c.n_rows)::BIGINT AS n_rows
FROM c LEFT JOIN f USING (chunk_id) GROUP BY coalesce(f.head, c.chunk_id)
