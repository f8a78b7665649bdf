-- Messages of the selected files, each as often as it occurs.
WITH parts AS (
  SELECT label, file, string_split(regexp_replace(file, '\.parquet$', ''), '-') AS p FROM wave_manifest
), nums AS (
  SELECT label, file,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[len(p) - 2], '[0-9]+') THEN TRY_CAST(p[len(p) - 2] AS INTEGER) END AS y,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[len(p) - 1], '[0-9]+') THEN TRY_CAST(p[len(p) - 1] AS INTEGER) END AS m,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[len(p)], '[0-9]+') THEN TRY_CAST(p[len(p)] AS INTEGER) END AS d
  FROM parts
), sel AS (
  SELECT DISTINCT replace(CASE WHEN position('Z:' IN file) > 0
                  THEN substr(file, 1, position('Z:' IN file) - 1) || '/Volumes' || substr(file, position('Z:' IN file) + 2)
                  ELSE file END, '\', '/') AS path
  FROM nums
  WHERE label = 'Unspecified Invasive Blood Pressure Waveform (P)'
    AND y BETWEEN 1 AND 9999
    AND TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) > DATE '2025-05-01'
)
SELECT * FROM wave_messages WHERE file IN (SELECT path FROM sel)
