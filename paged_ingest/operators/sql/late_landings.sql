WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM responses),
d AS (SELECT api_name, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(landed_at) - epoch_us(sent_at) - elapsed_ms::BIGINT * 1000) / 1e6 AS delay_s FROM a)
SELECT api_name, day, count(*) AS attempts, count(*) FILTER (WHERE delay_s > 3600) AS late,
       max(delay_s) AS max_delay_s, (count(*) FILTER (WHERE delay_s > 3600)) / count(*) AS late_share
FROM d GROUP BY ALL
