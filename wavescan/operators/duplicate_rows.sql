-- Every copy of each row of the first stored run that occurs more than once.
SELECT csns, start_time, end_time, qualified_us, device_attributes, wave_label, wave_ids, points_of_care, facilities, rooms, beds, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, verdict, file FROM (
  SELECT csn AS csns, start_time, end_time, icp_time_us AS qualified_us, device_attribute AS device_attributes, wavelabel AS wave_label, device_id AS wave_ids, point_of_care AS points_of_care, facility AS facilities, room AS rooms, bed AS beds, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, include_exclude AS verdict, file, count(*) OVER (PARTITION BY csn, start_time, end_time, icp_time_us, device_attribute, wavelabel, device_id, point_of_care, facility, room, bed, channel_ids, channel_means, channel_medians, channel_mins, channel_maxs, channel_rows, include_exclude, file) AS copies
  FROM scan_results_first
) WHERE copies > 1
