SELECT ts_code, (row_number() OVER (ORDER BY ts_code) - 1) // 3 AS batch_no
FROM (SELECT DISTINCT ts_code FROM securities WHERE list_status = 'L')
