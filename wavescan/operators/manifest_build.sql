-- The catalogue rebuilt from the messages: rows per (file, non-null label).
SELECT wave_label AS label, count(*) AS count, file
FROM wave_messages
WHERE wave_label IS NOT NULL
GROUP BY file, wave_label
