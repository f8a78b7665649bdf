-- Listed files that no stored run has certainly scanned, with the date in their name.
WITH stored AS (
  SELECT file FROM scan_results_first UNION SELECT file FROM scan_results_second
), listed AS (
  SELECT DISTINCT path FROM export_paths WHERE path IS NOT NULL
), matches AS (
  SELECT path, count(*) OVER (PARTITION BY file) AS n FROM stored JOIN listed ON path = file OR ends_with(path, '/' || file)
), parts AS (
  SELECT path, min(n) AS n, string_split(regexp_replace(path, '\.parquet$', ''), '-')[-3:] AS p
  FROM listed LEFT JOIN matches USING (path) GROUP BY path
)
SELECT path, CASE WHEN n IS NULL THEN 'unscanned' ELSE 'ambiguous' END AS status,
       CASE WHEN len(p) = 3 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+')))
            THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(p[1] AS INTEGER), TRY_CAST(p[2] AS INTEGER), TRY_CAST(p[3] AS INTEGER)) AS DATE) END AS file_date
FROM parts WHERE n IS NULL OR n > 1
