-- rounding: floating-point results; compare after rounding.
-- Per (file, label) of accepted files: channel arrays ordered by channel mean.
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
SELECT file, wave_label, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows FROM vec
