WITH k AS (SELECT attempt_id, api_name, sent_at, epoch_us(sent_at) AS t FROM (@classified_attempts@) c),
q AS (@latest_limits@),
w AS (
  SELECT k.*, (SELECT count(*) FROM k k2 WHERE k2.api_name = k.api_name AND k2.t > k.t - 60000000 AND k2.t <= k.t) AS calls_in_window,
         (SELECT min(k2.t) FROM k k2 WHERE k2.api_name = k.api_name AND k2.t > k.t - 60000000 AND k2.t <= k.t) AS first_t
  FROM k)
SELECT attempt_id, w.api_name, sent_at, q.rate_limit AS quota, calls_in_window,
       coalesce(q.rate_limit > 0 AND calls_in_window > q.rate_limit, false) AS over_quota,
       CASE WHEN coalesce(q.rate_limit > 0 AND calls_in_window > q.rate_limit, false)
            THEN 60 - (t - first_t) / 1e6 END AS wait_s
FROM w LEFT JOIN q ON q.api_name = w.api_name
