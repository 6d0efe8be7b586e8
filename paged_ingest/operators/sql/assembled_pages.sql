-- Pages of every run and chunk in order, with terminal, kept, first_pos and gap.
WITH k AS (@classified_attempts@),
p AS (
  SELECT * FROM (
    SELECT k.*, row_number() OVER (PARTITION BY request_id ORDER BY attempt, attempt_id) AS rn
    FROM k WHERE class = 'ok') WHERE rn = 1),
n AS (
  SELECT p.*,
    (row_number() OVER w - 1) AS page_no,
    coalesce(has_more = false OR (has_more IS NULL AND req_limit IS NOT NULL AND n_items < req_limit)
             OR n_items = 0, false) AS terminal,
    lag(req_offset) OVER w AS prev_offset, lag(n_items) OVER w AS prev_items,
    coalesce(sum(n_items) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM p WINDOW w AS (PARTITION BY run_id, chunk_id ORDER BY req_offset NULLS FIRST, request_id)),
t AS (
  SELECT n.*, min(CASE WHEN terminal THEN page_no END) OVER (PARTITION BY run_id, chunk_id) AS first_terminal
  FROM n)
SELECT t.*, (first_terminal IS NULL OR page_no <= first_terminal) AS kept,
  CASE WHEN first_terminal IS NULL OR page_no <= first_terminal THEN before END AS first_pos,
  (first_terminal IS NULL OR page_no <= first_terminal) AND
  CASE WHEN page_no = 0 THEN coalesce(req_offset > 0, false)
       ELSE coalesce(req_offset <> prev_offset + prev_items, false) END AS gap
FROM t
