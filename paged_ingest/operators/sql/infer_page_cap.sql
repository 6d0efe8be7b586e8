WITH k AS (@classified_attempts@),
u AS (SELECT api_name, arg_min((class, has_more, n_items), (sent_at, attempt_id)) AS u
      FROM k WHERE req_limit IS NULL GROUP BY api_name),
f AS (SELECT api_name, max(req_limit) AS fb FROM k
      WHERE class = 'ok' AND req_limit IN (500000, 200000, 100000, 50000, 20000, 10000, 5000) GROUP BY api_name),
e AS (SELECT DISTINCT api_name FROM k)
SELECT e.api_name,
  CASE WHEN u.u IS NOT NULL AND u.u[1] = 'ok' THEN
         CASE WHEN u.u[2] = false THEN 0 WHEN u.u[2] = true THEN u.u[3]
              WHEN u.u[3] > 0 AND u.u[3] % 1000 = 0 THEN u.u[3] ELSE 0 END
       WHEN f.fb IS NOT NULL THEN f.fb ELSE 5000 END::INTEGER AS page_cap,
  CASE WHEN u.u IS NOT NULL AND u.u[1] = 'ok' THEN 'probe' WHEN f.fb IS NOT NULL THEN 'fallback' ELSE 'default' END AS source
FROM e LEFT JOIN u USING (api_name) LEFT JOIN f USING (api_name)
