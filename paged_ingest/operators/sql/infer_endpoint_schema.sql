WITH p AS (SELECT api_name, attempt_id, sent_at, body, CAST(json_extract(body, '$.data.fields') AS VARCHAR[]) AS f
           FROM (@classified_attempts@) k WHERE class = 'ok'),
fp AS (SELECT api_name, attempt_id, sent_at, body, unnest(f) AS field, generate_subscripts(f, 1) - 1 AS position FROM p),
items AS (SELECT attempt_id, unnest(CAST(json_extract(body, '$.data.items') AS JSON[])) AS it FROM p),
cells AS (SELECT fp.api_name, fp.field, json_type(it, '$[' || fp.position || ']') AS t
          FROM fp JOIN items USING (attempt_id)),
typ AS (SELECT api_name, field,
          count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS nn,
          count(*) FILTER (WHERE t = 'VARCHAR') AS s,
          count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS l,
          count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')) AS num
        FROM cells GROUP BY ALL),
pos AS (SELECT api_name, field, arg_min(position, (sent_at, attempt_id)) AS position, count(DISTINCT attempt_id) AS pages
        FROM fp GROUP BY ALL)
SELECT pos.api_name, pos.field, position::INTEGER AS position, pages,
  CASE WHEN coalesce(nn, 0) = 0 THEN 'null' WHEN s = nn THEN 'string' WHEN l = nn THEN 'long'
       WHEN num = nn THEN 'double' ELSE 'mixed' END AS type
FROM pos LEFT JOIN typ USING (api_name, field)
