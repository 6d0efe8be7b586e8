SELECT * FROM (@service_daily@) s WHERE pos >= 1000 AND pos < 1500
