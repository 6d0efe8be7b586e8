SELECT api_name, count(*) AS pages,
       count(*) FILTER (WHERE has_more_kind = 'bool') AS bool_flag,
       count(*) FILTER (WHERE has_more_kind = 'int') AS int_flag,
       count(*) FILTER (WHERE has_more_kind = 'none') AS no_flag,
       CASE WHEN count(*) FILTER (WHERE has_more_kind = 'bool') = count(*) THEN 'bool'
            WHEN count(*) FILTER (WHERE has_more_kind = 'int') = count(*) THEN 'int'
            WHEN count(*) FILTER (WHERE has_more_kind = 'none') = count(*) THEN 'none'
            ELSE 'mixed' END AS style
FROM (@classified_attempts@) k WHERE class = 'ok' GROUP BY api_name
