-- Every message of a non-null label with its decoded samples and flags.
-- begins with: decoded_messages
SELECT file, wave_label, channel_id, neuron_time, measurement_time,
       CASE WHEN data IS NOT NULL AND decode_as IS NOT NULL AND NOT bad
            THEN list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)) END AS samples,
       decode_as IS NOT NULL AS type_ok, bad
FROM dec
