SELECT api_name, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE class = 'ok') AS ok, count(*) FILTER (WHERE class = 'retryable') AS retryable,
       count(*) FILTER (WHERE class = 'end_of_range') AS end_of_range, count(*) FILTER (WHERE class = 'fatal') AS fatal,
       count(*) FILTER (WHERE throttled) AS throttled, count(*) FILTER (WHERE body IS NULL) AS no_reply,
       coalesce(sum(n_items) FILTER (WHERE class = 'ok'), 0)::BIGINT AS rows, avg(elapsed_ms) AS mean_elapsed_ms
FROM (@classified_attempts@) k GROUP BY ALL
