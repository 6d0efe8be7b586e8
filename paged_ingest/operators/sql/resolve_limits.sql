SELECT m.chunk_id, m.api_name, coalesce(m.page_size, s.limit_per_request, 5000)::INTEGER AS page_size,
       CASE WHEN m.page_size IS NOT NULL THEN 'explicit' WHEN s.limit_per_request IS NOT NULL THEN 'stored' ELSE 'default' END AS page_source,
       s.rate_limit AS quota
FROM (@merged_chunks@) m LEFT JOIN (@latest_limits@) s USING (api_name)
