-- Per facility, care location and month of the file's date: files exported, rejected, qualifying.
-- begins with: decoded_messages
, dated AS (
  SELECT m.*, string_split(regexp_replace(file, '\.parquet$', ''), '-') AS p FROM wave_messages m
), marked AS (
  SELECT m.facility, m.point_of_care, m.file, m.csn, b.reason IS NOT NULL AS rejected,
         b.reason IS NULL AND coalesce(c.qualifies, false) AS q,
         epoch_us(m.measurement_time) - epoch_us(m.neuron_time) AS span_us,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[-3], '[0-9]{1,4}') AND regexp_full_match(p[-2], '[0-9]{1,2}') AND regexp_full_match(p[-1], '[0-9]{1,2}')
              THEN date_trunc('month', TRY_CAST(printf('%04d-%02d-%02d', CAST(p[-3] AS INT), CAST(p[-2] AS INT), CAST(p[-1] AS INT)) AS DATE)) END AS month
  FROM dated m LEFT JOIN bad_files b ON m.file = b.file
  LEFT JOIN ch c ON m.file = c.file AND m.wave_label = c.wave_label AND m.channel_id = c.channel_id
)
SELECT facility, point_of_care, CAST(month AS DATE) AS month, count(DISTINCT file) AS files,
       count(DISTINCT file) FILTER (WHERE rejected) AS rejected_files,
       count(DISTINCT file) FILTER (WHERE q) AS qualifying_files,
       count(DISTINCT csn) FILTER (WHERE q) AS encounters,
       CAST(coalesce(sum(span_us) FILTER (WHERE q), 0) AS BIGINT) AS qualified_us
FROM marked GROUP BY facility, point_of_care, month
