WITH k AS (@classified_attempts@),
r AS (SELECT run_id, coalesce(sum(n_items) FILTER (WHERE class = 'ok'), 0) AS rows,
             (max(epoch_us(sent_at) + elapsed_ms::BIGINT * 1000) - min(epoch_us(sent_at))) / 1e6 AS seconds
      FROM k GROUP BY run_id)
SELECT max_workers, count(*) AS runs, sum(rows)::BIGINT AS rows, sum(seconds) AS seconds,
       CASE WHEN sum(seconds) = 0 THEN 0 ELSE sum(rows) / sum(seconds) END AS rows_per_s
FROM r JOIN runs USING (run_id) GROUP BY max_workers
