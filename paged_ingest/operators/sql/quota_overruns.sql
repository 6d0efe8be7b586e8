SELECT api_name, count(*) AS calls, count(*) FILTER (WHERE over_quota) AS over_quota_calls,
       max(calls_in_window) AS max_calls_in_window, any_value(quota) AS quota, max(wait_s) AS worst_wait_s
FROM (@quota_window@) w GROUP BY api_name
