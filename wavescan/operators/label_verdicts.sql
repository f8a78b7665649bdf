-- Per (file, label) of accepted files: verdict and number of qualifying channels.
-- begins with: decoded_messages
SELECT file, wave_label, verdict, CAST(n_qualifying AS BIGINT) AS n_qualifying FROM summary
