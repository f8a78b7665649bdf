-- Dated catalogue rows strictly after 2025-05-01.
WITH parts AS (
  SELECT label, count, file,
         string_split(regexp_replace(file, '\.parquet$', ''), '-') AS p
  FROM wave_manifest
), toks AS (
  SELECT label, count, file,
         CASE WHEN len(p) >= 3 THEN p[len(p) - 2] END AS y,
         CASE WHEN len(p) >= 3 THEN p[len(p) - 1] END AS m,
         CASE WHEN len(p) >= 3 THEN p[len(p)] END AS d
  FROM parts
), nums AS (
  SELECT label, count, file,
         CASE WHEN regexp_full_match(y, '[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(m, '[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS d
  FROM toks
), dated AS (
  SELECT label, count, file,
         CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d IS NOT NULL
              THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS file_date
  FROM nums
)
SELECT label, count, file, file_date FROM dated
WHERE file_date IS NOT NULL AND file_date > DATE '2025-05-01'
