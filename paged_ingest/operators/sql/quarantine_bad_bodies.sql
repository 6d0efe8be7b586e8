SELECT attempt_id, request_id, api_name, http_status,
       CASE WHEN json_valid(body) THEN 'no_code' ELSE 'not_json' END AS reason,
       length(body)::BIGINT AS body_chars
FROM (@classified_attempts@) k
WHERE body IS NOT NULL AND code IS NULL
