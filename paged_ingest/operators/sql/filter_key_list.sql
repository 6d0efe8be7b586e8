SELECT * FROM daily_bars WHERE ts_code IN (
  SELECT trim(k) FROM (SELECT unnest(string_split(ts_code, ',')) AS k FROM securities WHERE industry = '银行') WHERE trim(k) <> '')
