SELECT batch_no, string_agg(ts_code, ',' ORDER BY ts_code) AS codes, count(*)::INTEGER AS n_codes
FROM (@listed_keys@) k GROUP BY batch_no
