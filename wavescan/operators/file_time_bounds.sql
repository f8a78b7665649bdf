-- Earliest start and latest end per file over all its rows.
SELECT file, min(neuron_time) AS start_time, max(measurement_time) AS end_time
FROM wave_messages
GROUP BY file
