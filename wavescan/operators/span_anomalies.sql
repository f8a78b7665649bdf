-- Per file with a negative span or a missing time: counts of each kind.
SELECT file, count(*) AS messages,
       count(*) FILTER (WHERE measurement_time < neuron_time) AS negative_spans,
       count(*) FILTER (WHERE measurement_time = neuron_time) AS zero_spans,
       count(*) FILTER (WHERE neuron_time IS NULL OR measurement_time IS NULL) AS null_spans
FROM wave_messages
GROUP BY file
HAVING count(*) FILTER (WHERE measurement_time < neuron_time) > 0
    OR count(*) FILTER (WHERE neuron_time IS NULL OR measurement_time IS NULL) > 0
