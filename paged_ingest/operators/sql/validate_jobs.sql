SELECT job_id, reason IS NULL AS valid, reason FROM (
  SELECT job_id, CASE
    WHEN file_format IS NOT NULL AND file_format NOT IN ('csv', 'parquet') THEN 'bad_format'
    WHEN file_format IS NOT NULL AND (output_dir IS NULL OR output_dir = '') THEN 'no_output_dir'
    WHEN coalesce(page_size < 0, false) OR coalesce(max_pages < 1, false) THEN 'bad_paging' END AS reason
  FROM jobs)
