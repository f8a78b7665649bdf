-- rounding: floating-point results; compare after rounding.
-- The 19-column summary of every accepted file and label.
-- begins with: decoded_messages
, vec AS (
  SELECT c.file, c.wave_label,
         list(TRY_CAST(c.channel_id AS INTEGER) ORDER BY c.channel_mean NULLS FIRST, c.channel_id NULLS FIRST) AS channel_ids,
         list(c.channel_mean ORDER BY c.channel_mean NULLS FIRST, c.channel_id NULLS FIRST) AS channel_means,
         list(c.channel_median ORDER BY c.channel_mean NULLS FIRST, c.channel_id NULLS FIRST) AS channel_medians,
         list(c.channel_min ORDER BY c.channel_mean NULLS FIRST, c.channel_id NULLS FIRST) AS channel_mins,
         list(c.channel_max ORDER BY c.channel_mean NULLS FIRST, c.channel_id NULLS FIRST) AS channel_maxs,
         list(CAST(c.channel_rows AS BIGINT) ORDER BY c.channel_mean NULLS FIRST, c.channel_id NULLS FIRST) AS channel_rows
  FROM ch c JOIN bad_files b ON c.file = b.file WHERE b.reason IS NULL
  GROUP BY c.file, c.wave_label
)
, bounds AS (
  SELECT file, min(neuron_time) AS start_time, max(measurement_time) AS end_time FROM wave_messages GROUP BY file
)
SELECT s.csns, bo.start_time, bo.end_time, s.qualified_us, s.device_attributes, s.wave_label, s.wave_ids,
       s.points_of_care, s.facilities, s.rooms, s.beds, v.channel_ids, v.channel_means, v.channel_medians,
       v.channel_mins, v.channel_maxs, v.channel_rows, s.verdict, s.file
FROM summary s
JOIN vec v ON s.file = v.file AND s.wave_label = v.wave_label
JOIN bounds bo ON s.file = bo.file
