-- Every message with measurement_time - neuron_time in microseconds (wall clock).
SELECT file, wave_label, channel_id, neuron_time, measurement_time,
       epoch_us(measurement_time) - epoch_us(neuron_time) AS span_us
FROM wave_messages
