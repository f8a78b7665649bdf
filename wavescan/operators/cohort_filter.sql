-- Rows of the first stored run whose encounters, joined with ',', are in the cohort.
SELECT array_to_string(csn, ',') AS csn, start_time, end_time, icp_time_us AS qualified_us,
       device_attribute AS device_attributes, wavelabel AS wave_label, device_id AS wave_ids,
       point_of_care AS points_of_care, facility AS facilities, room AS rooms, bed AS beds, channel_ids,
       channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, include_exclude AS verdict, file
FROM scan_results_first
WHERE array_to_string(csn, ',') IN (SELECT csn FROM cohort_csns WHERE csn IS NOT NULL)
