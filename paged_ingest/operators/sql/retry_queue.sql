SELECT request_id, chunk_id, run_id, api_name, req_offset, req_limit, attempts,
       last_sent_at, least(pow(2, attempts - 1), 60)::DOUBLE AS next_delay_s
FROM (@request_outcomes@) o
WHERE last_class = 'retryable' AND attempts < 4
