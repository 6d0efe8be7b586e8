SELECT api_name, limit_per_request, rate_limit, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY api_name ORDER BY last_updated DESC,
        limit_per_request DESC NULLS LAST, rate_limit DESC NULLS LAST) AS rn FROM api_limits)
WHERE rn = 1
