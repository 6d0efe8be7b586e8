SELECT * FROM daily_bars WHERE ts_code IN (SELECT ts_code FROM securities WHERE list_status = 'L')
