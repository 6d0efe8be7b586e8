WITH cur AS (@latest_limits@),
upd AS (SELECT api_name, arg_max((limit_per_request, rate_limit, changed_at), (changed_at, change_id)) AS u
        FROM limit_changes WHERE action = 'save' GROUP BY api_name)
SELECT api_name, limit_per_request, rate_limit, last_updated FROM cur
WHERE api_name NOT IN (SELECT api_name FROM upd WHERE api_name IS NOT NULL)
UNION ALL
SELECT api_name, u[1], u[2], u[3] FROM upd
