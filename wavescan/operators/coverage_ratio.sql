-- rounding: floating-point results; compare after rounding.
-- Qualified time as a share of the file span, per accepted (file, label).
-- begins with: decoded_messages
, bounds AS (
  SELECT file, epoch_us(max(measurement_time)) - epoch_us(min(neuron_time)) AS file_span_us FROM wave_messages GROUP BY file
)
SELECT s.file, s.wave_label, s.qualified_us, b.file_span_us,
       CASE WHEN b.file_span_us <> 0 THEN CAST(s.qualified_us AS DOUBLE) / CAST(b.file_span_us AS DOUBLE) END AS coverage
FROM summary s JOIN bounds b ON s.file = b.file
