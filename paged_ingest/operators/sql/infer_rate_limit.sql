WITH k AS (@classified_attempts@),
t0 AS (SELECT api_name, min(sent_at) AS window_start FROM k GROUP BY api_name),
win AS (SELECT k.*, t0.window_start FROM k JOIN t0 USING (api_name)
        WHERE epoch_us(sent_at) < epoch_us(window_start) + 60000000),
thr AS (SELECT api_name, min((sent_at, attempt_id)) AS t FROM win
        WHERE coalesce(msg LIKE '%每分钟最多访问%', false) GROUP BY api_name)
SELECT win.api_name,
       greatest(1, count(*) FILTER (WHERE class = 'ok' AND (thr.t IS NULL OR (sent_at, attempt_id) < thr.t)))::INTEGER AS rate_limit,
       any_value(thr.t) IS NOT NULL AS throttled, any_value(window_start) AS window_start
FROM win LEFT JOIN thr USING (api_name) GROUP BY win.api_name
