-- The first run's rows of pairs (file, label) that the second did not scan, and the second run's.
WITH both_runs AS (
  SELECT 1 AS run, * FROM scan_results_first UNION ALL SELECT 2 AS run, * FROM scan_results_second
), matches AS (
  SELECT s.file, count(DISTINCT path) AS n, min(path) AS path
  FROM (SELECT DISTINCT file FROM both_runs) s JOIN export_paths p ON path = s.file OR suffix(path, '/' || s.file)
  GROUP BY s.file
), resolved AS (
  SELECT run, csn AS csns, start_time, end_time, icp_time_us AS qualified_us, device_attribute AS device_attributes, wavelabel AS wave_label, device_id AS wave_ids, point_of_care AS points_of_care, facility AS facilities, room AS rooms, bed AS beds, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, include_exclude AS verdict, CASE WHEN n = 1 THEN path ELSE b.file END AS file
  FROM both_runs b LEFT JOIN matches m ON b.file = m.file
)
SELECT DISTINCT csns, start_time, end_time, qualified_us, device_attributes, wave_label, wave_ids, points_of_care, facilities, rooms, beds, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, verdict, file
FROM resolved r
WHERE run = 2 OR NOT EXISTS (SELECT 1 FROM resolved l WHERE l.run = 2 AND l.file = r.file AND l.wave_label = r.wave_label)
