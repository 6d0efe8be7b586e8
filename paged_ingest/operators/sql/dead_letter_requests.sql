SELECT request_id, chunk_id, run_id, api_name, attempts, last_code AS code, last_msg AS msg,
       CASE WHEN last_class = 'fatal' THEN 'fatal' ELSE 'retries_exhausted' END AS reason
FROM (@request_outcomes@) o
WHERE last_class = 'fatal' OR (last_class = 'retryable' AND attempts >= 4)
