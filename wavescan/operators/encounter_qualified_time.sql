-- Per encounter listed in summary rows: rows, passing rows, files, qualified time.
-- begins with: decoded_messages
, e AS (SELECT file, verdict, qualified_us, unnest(csns) AS csn FROM summary)
SELECT csn, CAST(count(*) AS BIGINT) AS summary_rows,
       CAST(count(*) FILTER (WHERE verdict = 'pass') AS BIGINT) AS passing_rows,
       CAST(count(DISTINCT file) AS BIGINT) AS files, CAST(sum(qualified_us) AS BIGINT) AS qualified_us
FROM e WHERE csn IS NOT NULL GROUP BY csn
