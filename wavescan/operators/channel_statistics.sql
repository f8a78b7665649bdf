-- rounding: floating-point results; compare after rounding.
-- Per channel of accepted files: statistics of message means and message count.
-- begins with: decoded_messages
SELECT c.file, c.wave_label, c.channel_id, c.channel_mean, c.channel_median, c.channel_min, c.channel_max,
       CAST(c.channel_rows AS BIGINT) AS channel_rows
FROM ch c JOIN bad_files b ON c.file = b.file WHERE b.reason IS NULL
