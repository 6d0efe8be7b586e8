WITH fresh AS (SELECT * FROM (@fresh_rows@) r WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL),
both_tables AS (
  SELECT ts_code, trade_date, open, high, low, close, vol, landed_at, 'stored' AS source, NULL AS fields FROM daily_bars
  UNION ALL SELECT ts_code, trade_date, open, high, low, close, vol, landed_at, 'fresh', fields FROM fresh),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY landed_at DESC, close DESC NULLS LAST, vol DESC NULLS LAST,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, source DESC) AS r FROM both_tables)
SELECT ts_code, trade_date,
       list({'v': open} ORDER BY r) FILTER (fields IS NULL OR list_contains(fields, 'open'))[1].v AS open,
       list({'v': high} ORDER BY r) FILTER (fields IS NULL OR list_contains(fields, 'high'))[1].v AS high,
       list({'v': low} ORDER BY r) FILTER (fields IS NULL OR list_contains(fields, 'low'))[1].v AS low,
       list({'v': close} ORDER BY r) FILTER (fields IS NULL OR list_contains(fields, 'close'))[1].v AS close,
       list({'v': vol} ORDER BY r) FILTER (fields IS NULL OR list_contains(fields, 'vol'))[1].v AS vol,
       arg_min(landed_at, r) AS landed_at, arg_min(source, r) AS source
FROM ranked GROUP BY ts_code, trade_date
