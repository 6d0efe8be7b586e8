SELECT ts_code, trade_date, open, high, low, close, pre_close, vol, amount, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
    ORDER BY landed_at DESC, close DESC NULLS LAST, vol DESC NULLS LAST) AS rn FROM daily_bars) WHERE rn = 1
