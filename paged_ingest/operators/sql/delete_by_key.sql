SELECT * FROM (@latest_limits@) cur
WHERE NOT EXISTS (SELECT 1 FROM limit_changes c WHERE c.action = 'remove' AND c.api_name = cur.api_name)
