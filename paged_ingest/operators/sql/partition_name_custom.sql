SELECT chunk_id, api_name || '-' ||
       coalesce((list_filter(merged, lambda e: e.key = 'trade_date'))[1].value, 'nodate') || '-' ||
       chunk_index::VARCHAR || '.' || file_format AS name
FROM (@named_chunks@) n
