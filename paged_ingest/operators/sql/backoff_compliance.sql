WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM responses),
prev AS (
  SELECT request_id, attempt,
         arg_max(epoch_us(sent_at) + elapsed_ms::BIGINT * 1000, attempt_id) AS end_us
  FROM a GROUP BY request_id, attempt)
SELECT a.attempt_id, a.request_id, a.attempt,
       (epoch_us(a.sent_at) - p.end_us) / 1e6 AS gap_s,
       least(pow(2, a.attempt - 1), 60)::DOUBLE AS min_delay_s,
       (epoch_us(a.sent_at) - p.end_us) / 1e6 < least(pow(2, a.attempt - 1), 60) AS too_early
FROM a JOIN prev p ON p.request_id = a.request_id AND p.attempt = a.attempt - 1
WHERE a.attempt >= 1
