-- Care locations listed by a passing row of the first stored run.
SELECT DISTINCT p AS point_of_care
FROM (SELECT unnest(point_of_care) AS p FROM scan_results_first WHERE include_exclude = 'pass')
WHERE p IS NOT NULL
