-- Mean of every message of the summarised labels in accepted files.
-- begins with: decoded_messages
SELECT d.file, d.wave_label, d.channel_id, d.neuron_time, d.measurement_time, d.message_mean
FROM dec d JOIN bad_files b ON d.file = b.file WHERE b.reason IS NULL
