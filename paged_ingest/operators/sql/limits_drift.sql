WITH cap AS (@infer_page_cap@), rate AS (@infer_rate_limit@), st AS (@latest_limits@)
SELECT cap.api_name, st.limit_per_request AS stored_page_cap, cap.page_cap AS inferred_page_cap,
       cap.source AS cap_source, st.rate_limit AS stored_quota, rate.rate_limit AS inferred_quota,
       cap.source IN ('probe', 'fallback') AND st.limit_per_request IS DISTINCT FROM cap.page_cap AS page_cap_stale,
       rate.throttled AND st.rate_limit IS DISTINCT FROM rate.rate_limit AS quota_stale
FROM cap JOIN rate USING (api_name) LEFT JOIN st USING (api_name)
