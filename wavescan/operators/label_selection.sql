-- Every distinct non-null label of each file, present.
SELECT DISTINCT file, wave_label, true AS present FROM wave_messages WHERE wave_label IS NOT NULL
