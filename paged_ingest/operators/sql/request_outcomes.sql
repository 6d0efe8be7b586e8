-- One row per request: attempts and its first and last attempt.
SELECT request_id, count(*) AS attempts,
       arg_min(class, (attempt, attempt_id)) AS first_class,
       arg_max(class, (attempt, attempt_id)) AS last_class,
       arg_max(code, (attempt, attempt_id)) AS last_code,
       arg_max(msg, (attempt, attempt_id)) AS last_msg,
       arg_max(sent_at, (attempt, attempt_id)) AS last_sent_at,
       arg_max(chunk_id, (attempt, attempt_id)) AS chunk_id,
       arg_max(run_id, (attempt, attempt_id)) AS run_id,
       arg_max(api_name, (attempt, attempt_id)) AS api_name,
       arg_max(req_offset, (attempt, attempt_id)) AS req_offset,
       arg_max(req_limit, (attempt, attempt_id)) AS req_limit,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM (@classified_attempts@) k GROUP BY request_id
