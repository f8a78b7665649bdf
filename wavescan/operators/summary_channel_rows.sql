-- One row per position of the aligned channel arrays of the first stored run.
SELECT file, wavelabel AS wave_label, start_time, include_exclude AS verdict,
       CAST(i - 1 AS INTEGER) AS position,
       channel_ids[i] AS channel_id, channel_means[i] AS channel_mean, channel_medians[i] AS channel_median,
       channel_mins[i] AS channel_min, channel_maxs[i] AS channel_max, channel_rows[i] AS channel_rows
FROM (SELECT *, generate_subscripts(channel_ids, 1) AS i FROM scan_results_first)
