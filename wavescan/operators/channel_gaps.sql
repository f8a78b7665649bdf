-- Gaps over 60 s in qualifying channels between the latest earlier end and a start.
-- begins with: decoded_messages
, t AS (
  SELECT DISTINCT d.file, d.wave_label, d.channel_id, d.neuron_time, d.measurement_time
  FROM dec d
  JOIN bad_files b ON d.file = b.file
  JOIN ch c ON d.file = c.file AND d.wave_label = c.wave_label AND d.channel_id = c.channel_id
  WHERE b.reason IS NULL AND c.qualifies AND d.neuron_time IS NOT NULL AND d.measurement_time IS NOT NULL
), w AS (
  SELECT *, max(measurement_time) OVER (PARTITION BY file, wave_label, channel_id ORDER BY neuron_time, measurement_time
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM t
)
SELECT file, wave_label, channel_id, prev_end AS gap_start, neuron_time AS gap_end,
       epoch_us(neuron_time) - epoch_us(prev_end) AS gap_us
FROM w WHERE epoch_us(neuron_time) - epoch_us(prev_end) > 60000000
