SELECT DISTINCT ON (attempt_id) attempt_id, request_id, run_id, chunk_id, api_name, lane, req_offset,
       req_limit, attempt, sent_at, elapsed_ms, http_status, error, body, landed_at
FROM responses
