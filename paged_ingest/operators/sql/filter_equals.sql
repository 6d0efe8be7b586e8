SELECT * FROM securities WHERE list_status = 'L' AND market = '主板'
