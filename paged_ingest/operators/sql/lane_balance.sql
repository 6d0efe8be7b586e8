WITH l AS (
  SELECT run_id, lane, count(*) AS attempts, count(*) FILTER (WHERE class = 'ok') AS ok_pages,
         coalesce(sum(n_items) FILTER (WHERE class = 'ok'), 0)::BIGINT AS rows
  FROM (@classified_attempts@) k GROUP BY run_id, lane)
SELECT l.*, CASE WHEN sum(rows) OVER (PARTITION BY run_id) > 0
                 THEN rows / sum(rows) OVER (PARTITION BY run_id) END AS share
FROM l
