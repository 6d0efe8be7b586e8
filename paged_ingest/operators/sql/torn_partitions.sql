SELECT path, bytes, reason FROM (
  SELECT path, bytes, CASE
    WHEN regexp_matches(path, '\.(csv|parquet)\.tmp[0-9]+$') THEN 'temp'
    WHEN bytes = 0 THEN 'empty'
    WHEN (suffix(path, '.csv') OR suffix(path, '.parquet')) AND bytes < 32 THEN 'short' END AS reason
  FROM landed_files) WHERE reason IS NOT NULL
