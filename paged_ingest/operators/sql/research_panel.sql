WITH pages AS (
  SELECT api_name, json_extract_string(body, '$.data.fields[*]') AS f, unnest(json_extract(body, '$.data.items[*]')) AS i
  FROM (@classified_attempts@) k
  WHERE class = 'ok' AND list_contains(json_extract_string(body, '$.data.fields[*]'), 'title')),
notices AS (
  SELECT * FROM (SELECT api_name, json_extract_string(i, '$[' || (list_position(f, 'ts_code') - 1) || ']') AS ts_code,
                 json_extract_string(i, '$[' || (list_position(f, 'ann_date') - 1) || ']') AS ann_date,
                 json_extract_string(i, '$[' || (list_position(f, 'title') - 1) || ']') AS title FROM pages)
  WHERE ts_code IS NOT NULL AND ann_date IS NOT NULL AND title IS NOT NULL)
SELECT b.ts_code, b.trade_date, b.close, s.name, s.industry, n.ann_date, n.title, n.api_name
FROM (@daily_bars_latest@) b LEFT JOIN securities s USING (ts_code)
LEFT JOIN notices n ON n.ts_code = b.ts_code AND n.ann_date < b.trade_date
QUALIFY row_number() OVER (PARTITION BY b.ts_code, b.trade_date ORDER BY n.ann_date DESC NULLS LAST, n.title DESC, n.api_name DESC) = 1
