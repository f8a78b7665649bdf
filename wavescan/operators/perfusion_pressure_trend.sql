-- rounding: floating-point results; compare after rounding.
-- Per encounter and minute with both kinds of pressure: arterial minus intracranial.
-- begins with: decoded_messages
, used AS (
  SELECT d.csn, date_trunc('minute', d.neuron_time) AS minute_start, d.message_mean AS v,
         d.wave_label = 'Arterial Blood Pressure Waveform (ABP)' AS arterial
  FROM dec d JOIN bad_files b ON d.file = b.file AND b.reason IS NULL
  LEFT JOIN ch c ON d.file = c.file AND d.wave_label = c.wave_label AND d.channel_id = c.channel_id
  WHERE d.csn IS NOT NULL AND d.neuron_time IS NOT NULL AND NOT isnan(d.message_mean)
    AND (d.wave_label = 'Arterial Blood Pressure Waveform (ABP)'
         OR d.wave_label IN ('Unspecified Invasive Blood Pressure Waveform (P)', 'Intracranial Pressure Waveform (ICP)') AND c.qualifies)
)
SELECT csn, CAST(minute_start AS TIMESTAMP) AS minute_start, avg(v) FILTER (NOT arterial) AS icp_mean, avg(v) FILTER (arterial) AS abp_mean,
       avg(v) FILTER (arterial) - avg(v) FILTER (NOT arterial) AS perfusion_mean,
       count(*) FILTER (NOT arterial) AS icp_messages, count(*) FILTER (arterial) AS abp_messages
FROM used GROUP BY csn, minute_start HAVING bool_or(arterial) AND NOT bool_and(arterial)
