WITH seen AS (
  SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date, landed_at ORDER BY close DESC NULLS LAST, vol DESC NULLS LAST, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, pre_close DESC NULLS LAST, amount DESC NULLS LAST) AS r FROM daily_bars),
steps AS (
  SELECT *, [open, high, low, close, pre_close, vol, amount]::VARCHAR AS v,
         lag([open, high, low, close, pre_close, vol, amount]::VARCHAR) OVER (PARTITION BY ts_code, trade_date ORDER BY landed_at) AS before
  FROM seen WHERE r = 1)
SELECT ts_code, trade_date, (row_number() OVER w)::INTEGER AS version, open, high, low, close, pre_close, vol, amount,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM steps WHERE v IS DISTINCT FROM before
WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY landed_at)
