-- Rows removed by deduplication, and the total.
SELECT CAST((SELECT count(*) FROM scan_results_first)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_results_first)) AS BIGINT) AS removed_rows,
       CAST((SELECT count(*) FROM scan_results_first) AS BIGINT) AS total_rows
