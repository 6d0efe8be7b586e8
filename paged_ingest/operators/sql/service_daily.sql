-- daily_bars in the order the daily endpoint serves them, with 0-based pos.
SELECT row_number() OVER (ORDER BY ts_code NULLS FIRST, trade_date NULLS FIRST, landed_at NULLS FIRST,
         open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, vol NULLS FIRST) - 1 AS pos,
       ts_code, trade_date, open, high, low, close, vol
FROM daily_bars
