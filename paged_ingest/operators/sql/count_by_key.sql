SELECT ts_code, count(*) AS n FROM daily_bars WHERE ts_code IS NOT NULL GROUP BY ts_code
UNION ALL SELECT NULL, count(*) FROM daily_bars WHERE ts_code IS NOT NULL
