-- Distinct attempts of the request log with their envelope facts and class.
SELECT d.*,
  CASE WHEN code = 0 THEN 'ok'
       WHEN body IS NULL OR code IS NULL OR code IN (-1, 40203, 500, 503) THEN 'retryable'
       WHEN lower(msg) LIKE '%offset%' OR msg LIKE '%超出范围%' THEN 'end_of_range'
       ELSE 'fatal' END AS class,
  coalesce(msg LIKE '%每分钟最多访问%', false) AS throttled,
  CASE WHEN code = 0 THEN coalesce(json_array_length(body, '$.data.items'), 0) END AS n_items,
  CASE WHEN code = 0 THEN
    CASE WHEN json_type(body, '$.data.has_more') = 'BOOLEAN'
              THEN CAST(json_extract(body, '$.data.has_more') AS BOOLEAN)
         WHEN json_type(body, '$.data.has_more') IN ('BIGINT', 'UBIGINT')
              AND json_extract(body, '$.data.has_more')::VARCHAR IN ('0', '1')
              THEN json_extract(body, '$.data.has_more')::VARCHAR = '1' END END AS has_more,
  CASE WHEN code = 0 THEN
    CASE WHEN json_type(body, '$.data.has_more') IS NULL OR json_type(body, '$.data.has_more') = 'NULL' THEN 'none'
         WHEN json_type(body, '$.data.has_more') = 'BOOLEAN' THEN 'bool'
         WHEN json_type(body, '$.data.has_more') IN ('BIGINT', 'UBIGINT')
              AND json_extract(body, '$.data.has_more')::VARCHAR IN ('0', '1') THEN 'int'
         ELSE 'other' END END AS has_more_kind
FROM (
  SELECT c.*, CASE WHEN code IS NOT NULL THEN json_extract_string(body, '$.msg') END AS msg
  FROM (
    SELECT a.*,
      CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                AND json_type(body, '$.code') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(body, '$.code')::VARCHAR AS INTEGER) END AS code
    FROM (SELECT DISTINCT ON (attempt_id) * FROM responses) a
  ) c
) d
