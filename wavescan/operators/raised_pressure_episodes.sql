-- rounding: floating-point results; compare after rounding.
-- Per encounter: runs of consecutive minutes with a mean intracranial pressure above 22 mmHg.
-- begins with: decoded_messages
, minutes AS (
  SELECT d.csn, date_trunc('minute', d.neuron_time) AS m, avg(d.message_mean) AS p
  FROM dec d JOIN bad_files b ON d.file = b.file AND b.reason IS NULL
  JOIN ch c ON d.file = c.file AND d.wave_label = c.wave_label AND d.channel_id = c.channel_id AND c.qualifies
  WHERE d.csn IS NOT NULL AND d.neuron_time IS NOT NULL AND NOT isnan(d.message_mean)
    AND d.wave_label IN ('Unspecified Invasive Blood Pressure Waveform (P)', 'Intracranial Pressure Waveform (ICP)')
  GROUP BY ALL HAVING p > 22
), runs AS (
  SELECT *, epoch_us(m) // 60000000 - row_number() OVER (PARTITION BY csn ORDER BY m) AS run FROM minutes
)
SELECT csn, CAST(min(m) AS TIMESTAMP) AS start_minute, count(*) AS minutes, avg(p) AS mean_pressure, max(p) AS peak_pressure, sum(p - 22) AS dose
FROM runs GROUP BY csn, run
