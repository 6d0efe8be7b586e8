WITH p AS (SELECT api_name, body, list_position(CAST(json_extract(body, '$.data.fields') AS VARCHAR[]), 'ts_code') AS j
           FROM (@classified_attempts@) k WHERE class = 'ok'),
c AS (SELECT api_name, json_extract_string(it, '$[' || (j - 1) || ']') AS code
      FROM (SELECT api_name, j, unnest(CAST(json_extract(body, '$.data.items') AS JSON[])) AS it FROM p WHERE j IS NOT NULL))
SELECT api_name, count(code) AS n_cells, count(DISTINCT code) AS approx_codes
FROM c WHERE code IS NOT NULL GROUP BY api_name
