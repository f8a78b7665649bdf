WITH g AS (
  SELECT file, wave_label,
         count(DISTINCT data_type) + max(CASE WHEN data_type IS NULL THEN 1 ELSE 0 END) AS n_types,
         min(data_type) AS t
  FROM wave_messages WHERE wave_label IS NOT NULL GROUP BY file, wave_label
), gt AS (
  SELECT file, wave_label,
         CASE WHEN n_types > 1 THEN 'double'
              WHEN t = 'int' THEN 'int64'
              WHEN t = 'float' THEN 'float64'
              WHEN lower(t) IN ('int8', 'int16', 'int32', 'int64', 'float32', 'float64') THEN lower(t)
         END AS decode_as
  FROM g
), tok AS (
  SELECT m.*, gt.decode_as,
         list_transform(string_split(m.data, ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS toks
  FROM wave_messages m JOIN gt ON m.file = gt.file AND m.wave_label = gt.wave_label
), dec AS (
  SELECT *,
         coalesce(CASE WHEN data IS NULL OR decode_as IS NULL THEN false
              WHEN decode_as IN ('double', 'float32', 'float64')
                   THEN NOT list_bool_and(list_transform(toks, lambda x: coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[nN][aA][nN]'), false)))
              WHEN decode_as = 'int8' THEN NOT list_bool_and(list_transform(toks, lambda x: coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS HUGEINT) BETWEEN -128 AND 127, false)))
              WHEN decode_as = 'int16' THEN NOT list_bool_and(list_transform(toks, lambda x: coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS HUGEINT) BETWEEN -32768 AND 32767, false)))
              WHEN decode_as = 'int32' THEN NOT list_bool_and(list_transform(toks, lambda x: coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)))
              WHEN decode_as = 'int64' THEN NOT list_bool_and(list_transform(toks, lambda x: coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false)))
         END, false) AS bad,
         CASE WHEN data IS NOT NULL
              THEN list_reduce(list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)), lambda a, b: a + b) / len(toks)
         END AS message_mean,
         epoch_us(measurement_time) - epoch_us(neuron_time) AS span_us
  FROM tok
), ch AS (
  SELECT file, wave_label, channel_id,
         count(*) AS channel_rows,
         avg(message_mean) AS channel_mean,
         median(message_mean) AS channel_median,
         min(message_mean) AS channel_min,
         max(message_mean) AS channel_max,
         coalesce(sum(span_us), 0) AS span_sum,
         coalesce(avg(message_mean) BETWEEN 0 AND 25 AND NOT isnan(avg(message_mean)), false) AS qualifies
  FROM dec GROUP BY file, wave_label, channel_id
), bad_files AS (
  SELECT file,
         CASE WHEN bool_or(channel_id IS NOT NULL
                           AND NOT coalesce(regexp_full_match(channel_id, '[+-]?[0-9]+') AND TRY_CAST(channel_id AS INTEGER) IS NOT NULL, false))
                   THEN 'bad_channel'
              WHEN bool_or(bad) THEN 'bad_sample'
              WHEN bool_or(decode_as IS NULL) THEN 'bad_type'
         END AS reason
  FROM dec GROUP BY file
), labels AS (
  SELECT c.file, c.wave_label,
         CASE WHEN bool_or(qualifies) THEN 'pass' ELSE 'mean_crit_unmet' END AS verdict,
         count(*) FILTER (WHERE qualifies) AS n_qualifying,
         CAST(coalesce(sum(span_sum) FILTER (WHERE qualifies AND channel_id IS NOT NULL), 0) AS BIGINT) AS qualified_us
  FROM ch c JOIN bad_files b ON c.file = b.file
  WHERE b.reason IS NULL
  GROUP BY c.file, c.wave_label
), attrs AS (
  SELECT file, wave_label,
         list_sort(coalesce(list(DISTINCT csn) FILTER (WHERE csn IS NOT NULL), [])) AS csns,
         list_sort(coalesce(list(DISTINCT point_of_care) FILTER (WHERE point_of_care IS NOT NULL), [])) AS points_of_care,
         list_sort(coalesce(list(DISTINCT room_bed) FILTER (WHERE room_bed IS NOT NULL), [])) AS rooms,
         list_sort(coalesce(list(DISTINCT bed) FILTER (WHERE bed IS NOT NULL), [])) AS beds,
         list_sort(coalesce(list(DISTINCT facility) FILTER (WHERE facility IS NOT NULL), [])) AS facilities,
         list_sort(coalesce(list(DISTINCT device_attributes) FILTER (WHERE device_attributes IS NOT NULL), [])) AS device_attributes,
         list_sort(coalesce(list(DISTINCT wave_id) FILTER (WHERE wave_id IS NOT NULL), [])) AS wave_ids
  FROM wave_messages WHERE wave_label IS NOT NULL GROUP BY file, wave_label
), summary AS (
  SELECT l.*, a.csns, a.points_of_care, a.rooms, a.beds, a.facilities, a.device_attributes, a.wave_ids
  FROM labels l JOIN attrs a ON l.file = a.file AND l.wave_label = a.wave_label
)
