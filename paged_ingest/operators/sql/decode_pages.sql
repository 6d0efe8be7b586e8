-- Cells with the exact text of numbers: bare numbers are quoted before parsing.
WITH p AS (SELECT attempt_id, body FROM (@classified_attempts@) k WHERE class = 'ok'),
q AS (
  SELECT attempt_id,
    array_to_string(list_transform(
      list_zip(regexp_split_to_array(body, '"(?:[^"\\]|\\.)*"'),
               regexp_extract_all(body, '"(?:[^"\\]|\\.)*"')),
      lambda z: regexp_replace(z[1], '-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?', '"\0"', 'g') || coalesce(z[2], '')), '') AS qb
  FROM p),
f AS (SELECT attempt_id, qb, CAST(json_extract(qb, '$.data.fields') AS VARCHAR[]) AS fields FROM q),
it AS (SELECT attempt_id, fields, unnest(CAST(json_extract(qb, '$.data.items') AS JSON[])) AS item,
              generate_subscripts(CAST(json_extract(qb, '$.data.items') AS JSON[]), 1) - 1 AS item_no FROM f)
SELECT attempt_id, item_no::BIGINT AS item_no, fields[j + 1] AS field,
       json_extract_string(item, '$[' || j || ']') AS value
FROM (SELECT it.*, unnest(range(len(fields))) AS j FROM it)
