WITH days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS no FROM (SELECT DISTINCT trade_date FROM daily_bars)),
missing AS (
  SELECT s.ts_code, d.trade_date, d.no, d.no - row_number() OVER (PARTITION BY s.ts_code ORDER BY d.no) AS run
  FROM securities s JOIN days d ON d.trade_date >= s.list_date
  WHERE s.list_status = 'L' AND NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ts_code = s.ts_code AND b.trade_date = d.trade_date))
SELECT ts_code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_days FROM missing GROUP BY ts_code, run
