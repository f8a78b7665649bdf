-- Messages of wave id 51920, channel 2.
SELECT * FROM wave_messages WHERE wave_id = '51920' AND channel_id = '2'
