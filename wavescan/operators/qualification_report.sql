-- Passing rows, all rows and distinct encounters of passing rows in the first stored run.
SELECT CAST(count(*) FILTER (WHERE include_exclude = 'pass') AS BIGINT) AS passing_rows,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(DISTINCT c) FROM (SELECT unnest(csn) AS c FROM scan_results_first
                                            WHERE include_exclude = 'pass') WHERE c IS NOT NULL) AS BIGINT) AS passing_csns
FROM scan_results_first
