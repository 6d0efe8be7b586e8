SELECT api_name, size AS page_size, quota, lanes, CASE WHEN quota > 0 THEN quota // lanes END AS calls_per_lane,
       nullif(quota::BIGINT * size, 0) AS rows_per_minute
FROM (SELECT *, CASE WHEN size = 0 THEN 1 WHEN quota BETWEEN 1 AND 4 THEN quota ELSE 5 END AS lanes
      FROM (SELECT api_name, greatest(coalesce(limit_per_request, 5000), 0) AS size, greatest(coalesce(rate_limit, 60), 0) AS quota
            FROM (SELECT api_name FROM api_limits UNION SELECT api_name FROM jobs) LEFT JOIN (@latest_limits@) l USING (api_name)))
