-- Per cohort encounter, its second-to-last file by (earliest start, file).
WITH m AS (
  SELECT array_to_string(csn, ',') AS csn, file, min(start_time) AS start_time
  FROM scan_results_first
  WHERE array_to_string(csn, ',') IN (SELECT csn FROM cohort_csns WHERE csn IS NOT NULL)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY csn ORDER BY start_time DESC NULLS LAST, file DESC) AS k FROM m
)
SELECT csn, file, start_time FROM r WHERE k = 2
