-- Sorted distinct attributes per (file, label) of accepted files.
-- begins with: decoded_messages
SELECT file, wave_label, csns, points_of_care, rooms, beds, facilities, device_attributes, wave_ids FROM summary
