-- Both stored runs appended, every row kept.
SELECT csn AS csns, start_time, end_time, icp_time_us AS qualified_us, device_attribute AS device_attributes, wavelabel AS wave_label, device_id AS wave_ids, point_of_care AS points_of_care, facility AS facilities, room AS rooms, bed AS beds, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, include_exclude AS verdict, file FROM scan_results_first
UNION ALL
SELECT csn AS csns, start_time, end_time, icp_time_us AS qualified_us, device_attribute AS device_attributes, wavelabel AS wave_label, device_id AS wave_ids, point_of_care AS points_of_care, facility AS facilities, room AS rooms, bed AS beds, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, include_exclude AS verdict, file FROM scan_results_second
