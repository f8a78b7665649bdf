-- Per care location listed in summary rows: rows, passing rows, time, encounters.
-- begins with: decoded_messages
, p AS (SELECT file, wave_label, verdict, qualified_us, csns, unnest(points_of_care) AS point_of_care FROM summary),
enc AS (SELECT point_of_care, count(DISTINCT c) AS encounters
        FROM (SELECT point_of_care, unnest(csns) AS c FROM p WHERE verdict = 'pass') WHERE c IS NOT NULL GROUP BY 1)
SELECT p.point_of_care, CAST(count(*) AS BIGINT) AS summary_rows,
       CAST(count(*) FILTER (WHERE verdict = 'pass') AS BIGINT) AS passing_rows,
       CAST(sum(qualified_us) AS BIGINT) AS qualified_us,
       CAST(coalesce(max(enc.encounters), 0) AS BIGINT) AS encounters
FROM p LEFT JOIN enc ON p.point_of_care = enc.point_of_care
WHERE p.point_of_care IS NOT NULL
GROUP BY p.point_of_care
