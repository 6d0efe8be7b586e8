SELECT attempt_id, request_id, api_name, code, msg, class, throttled, n_items, has_more
FROM (@classified_attempts@) k
