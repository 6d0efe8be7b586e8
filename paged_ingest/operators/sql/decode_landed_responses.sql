SELECT chunk_id, pos, ts_code, trade_date, open, high, low, close, vol FROM (@fresh_rows@) r
