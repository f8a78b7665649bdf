-- Messages exported more than once, with their number of copies.
SELECT file, wave_label, wave_id, channel_id, csn, point_of_care, room_bed, bed, facility, device_attributes,
       neuron_time, measurement_time, data_type, data, count(*) AS copies
FROM wave_messages
GROUP BY ALL
HAVING count(*) > 1
