-- Per encounter and day: qualified time, messages and files of qualifying messages.
-- begins with: decoded_messages
SELECT d.csn, CAST(d.neuron_time AS DATE) AS day, CAST(coalesce(sum(d.span_us), 0) AS BIGINT) AS qualified_us,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT d.file) AS BIGINT) AS files
FROM dec d
JOIN bad_files b ON d.file = b.file
JOIN ch c ON d.file = c.file AND d.wave_label = c.wave_label AND d.channel_id = c.channel_id
WHERE b.reason IS NULL AND c.qualifies AND d.csn IS NOT NULL AND d.neuron_time IS NOT NULL
GROUP BY d.csn, CAST(d.neuron_time AS DATE)
