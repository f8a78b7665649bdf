-- Per cohort encounter: files and joined points of care in time order, time and row count.
WITH m AS (
  SELECT array_to_string(csn, ',') AS csn, start_time, file, wavelabel,
         array_to_string(point_of_care, ',') AS poc, icp_time_us
  FROM scan_results_first
  WHERE array_to_string(csn, ',') IN (SELECT csn FROM cohort_csns WHERE csn IS NOT NULL)
)
SELECT csn,
       list(file ORDER BY start_time NULLS FIRST, file NULLS FIRST, wavelabel NULLS FIRST, poc NULLS FIRST) AS files,
       CAST(sum(icp_time_us) AS BIGINT) AS total_qualified_us,
       CAST(count(*) AS BIGINT) AS rows,
       list(poc ORDER BY start_time NULLS FIRST, file NULLS FIRST, wavelabel NULLS FIRST, poc NULLS FIRST) AS points_of_care
FROM m GROUP BY csn
