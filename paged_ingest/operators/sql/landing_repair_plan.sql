SELECT chunk_id, job_id, path, reason FROM (
  SELECT m.*, CASE WHEN status <> 'written' THEN 'not_written'
    WHEN path NOT IN (SELECT path FROM landed_files) THEN 'missing'
    WHEN path IN (SELECT path FROM (@torn_partitions@) t) THEN 'torn'
    WHEN path IN (SELECT path FROM (@partition_name_collisions@) c) THEN 'shared' END AS reason
  FROM (@sink_manifest@) m)
WHERE reason IS NOT NULL
