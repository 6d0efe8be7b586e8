WITH m AS (@sink_manifest@)
SELECT m.job_id, any_value(j.api_name) AS api_name, count(*) AS chunks,
       count(*) FILTER (WHERE status = 'written') AS written, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE m.path IN (SELECT path FROM landed_files)) AS files_present,
       coalesce(sum(n_rows), 0)::BIGINT AS rows
FROM m JOIN jobs j USING (job_id) GROUP BY m.job_id
