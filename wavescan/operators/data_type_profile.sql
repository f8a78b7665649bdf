-- Per (file, label): declared types, whether one is missing, and the decode type.
WITH g AS (
  SELECT file, wave_label,
         list_sort(list(DISTINCT data_type) FILTER (WHERE data_type IS NOT NULL)) AS data_types,
         bool_or(data_type IS NULL) AS has_null_type,
         count(DISTINCT data_type) AS n_types,
         min(data_type) AS t
  FROM wave_messages GROUP BY file, wave_label
)
SELECT file, wave_label, coalesce(data_types, []) AS data_types, has_null_type,
       CASE WHEN n_types + CASE WHEN has_null_type THEN 1 ELSE 0 END > 1 THEN 'double'
            WHEN t = 'int' THEN 'int64'
            WHEN t = 'float' THEN 'float64'
            WHEN lower(t) IN ('int8', 'int16', 'int32', 'int64', 'float32', 'float64') THEN lower(t)
       END AS decode_as
FROM g
