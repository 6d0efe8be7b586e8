WITH pairs AS (SELECT DISTINCT r.job_id, s.chunk_id, s.run_id FROM responses s JOIN runs r USING (run_id)),
ref AS (SELECT job_id, count(*) AS refetched_chunks FROM
          (SELECT job_id, chunk_id FROM pairs GROUP BY ALL HAVING count(*) >= 2) GROUP BY job_id)
SELECT job_id, count(*) AS runs, count(*) FILTER (WHERE status = 'stopped') AS stopped_runs,
       count(*) FILTER (WHERE attempt > 1) AS restarts, coalesce(any_value(ref.refetched_chunks), 0) AS refetched_chunks,
       arg_max(status, (attempt, started_at)) AS last_status, count(*) FILTER (WHERE ended_at IS NULL) AS open_runs
FROM runs LEFT JOIN ref USING (job_id) GROUP BY job_id
