SELECT ts_code, trade_date, open, high, low, close, vol, NULL::DOUBLE AS amount FROM daily_bars WHERE trade_date < '20240301'
UNION ALL
SELECT ts_code, trade_date, NULL, NULL, NULL, close, NULL, amount FROM daily_bars WHERE trade_date >= '20240301'
