-- Per label: rows, passing rows, files and qualified time of the summary.
-- begins with: decoded_messages
SELECT wave_label, CAST(count(*) AS BIGINT) AS summary_rows,
       CAST(count(*) FILTER (WHERE verdict = 'pass') AS BIGINT) AS passing_rows,
       CAST(count(DISTINCT file) AS BIGINT) AS files, CAST(sum(qualified_us) AS BIGINT) AS qualified_us
FROM summary GROUP BY wave_label
