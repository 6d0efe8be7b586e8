SELECT ts_code, trade_date, close, vol FROM daily_bars
