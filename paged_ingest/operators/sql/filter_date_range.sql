SELECT * FROM daily_bars WHERE trade_date >= '20240201' AND trade_date <= '20240229'
