-- Replays the changes one by one in (changed_at, change_id) order.
WITH RECURSIVE ch AS (
  SELECT row_number() OVER (ORDER BY changed_at, change_id) AS i, * FROM limit_changes),
start AS (@latest_limits@),
st(i, rec) AS (
  SELECT 0::BIGINT, coalesce((SELECT list((api_name, limit_per_request, rate_limit, last_updated)) FROM start),
                             [])::STRUCT(a VARCHAR, l INTEGER, r INTEGER, t TIMESTAMPTZ)[]
  UNION ALL
  SELECT ch.i,
    CASE ch.action
      WHEN 'clear' THEN []::STRUCT(a VARCHAR, l INTEGER, r INTEGER, t TIMESTAMPTZ)[]
      WHEN 'remove' THEN list_filter(st.rec, lambda e: e.a IS DISTINCT FROM ch.api_name)
      WHEN 'save' THEN list_append(list_filter(st.rec, lambda e: e.a IS DISTINCT FROM ch.api_name),
                                   {'a': ch.api_name, 'l': ch.limit_per_request, 'r': ch.rate_limit, 't': ch.changed_at})
      ELSE st.rec END
  FROM st JOIN ch ON ch.i = st.i + 1)
SELECT e.a AS api_name, e.l AS limit_per_request, e.r AS rate_limit, e.t AS last_updated
FROM (SELECT unnest(rec) AS e FROM st WHERE i = (SELECT max(i) FROM st))
