-- Writing chunks with their default file name and path.
SELECT m.*, nm || '.' || file_format AS name, output_dir || '/' || nm || '.' || file_format AS path
FROM (
  SELECT m.*,
    CASE WHEN len(merged) = 0 THEN 'part-' || lpad(chunk_index::VARCHAR, 6, '0')
    ELSE array_to_string(list_transform(list_sort(list_transform(merged, lambda e: {'k': e.key, 'v': e.value})),
      lambda e: coalesce(nullif(regexp_replace(regexp_replace(e.k, '[^0-9A-Za-z._=-]+', '_', 'g'), '^[._]+|[._]+$', '', 'g'), ''), 'empty')
           || '=' ||
           coalesce(nullif(regexp_replace(regexp_replace(coalesce(e.v, 'None'), '[^0-9A-Za-z._=-]+', '_', 'g'), '^[._]+|[._]+$', '', 'g'), ''), 'empty')),
      '__') END AS nm
  FROM (@merged_chunks@) m WHERE file_format IN ('csv', 'parquet')) m
