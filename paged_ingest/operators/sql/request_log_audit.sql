WITH k AS (@classified_attempts@),
o AS (@request_outcomes@),
q AS (@quota_window@)
SELECT a.api_name, a.attempts,
  coalesce(r.requests, 0) AS requests, coalesce(r.ok_requests, 0) AS ok_requests,
  coalesce(r.retry_pending, 0) AS retry_pending, coalesce(r.dead_letter, 0) AS dead_letter,
  coalesce(r.end_of_range, 0) AS end_of_range, a.throttled, coalesce(qq.over_quota, 0) AS over_quota
FROM (SELECT api_name, count(*) AS attempts, count(*) FILTER (WHERE throttled) AS throttled FROM k GROUP BY api_name) a
LEFT JOIN (SELECT api_name, count(*) AS requests, count(*) FILTER (WHERE last_class = 'ok') AS ok_requests,
             count(*) FILTER (WHERE last_class = 'retryable' AND attempts < 4) AS retry_pending,
             count(*) FILTER (WHERE last_class = 'fatal' OR (last_class = 'retryable' AND attempts >= 4)) AS dead_letter,
             count(*) FILTER (WHERE last_class = 'end_of_range') AS end_of_range
           FROM o GROUP BY api_name) r USING (api_name)
LEFT JOIN (SELECT api_name, count(*) FILTER (WHERE over_quota) AS over_quota FROM q GROUP BY api_name) qq USING (api_name)
