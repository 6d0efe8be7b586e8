SELECT chunk_id, e.key AS key, e.value AS value, e.source AS source
FROM (SELECT chunk_id, unnest(merged) AS e FROM (@merged_chunks@) m)
