-- Per (file, label) of accepted files: summed spans of qualifying channels.
-- begins with: decoded_messages
SELECT file, wave_label, qualified_us FROM summary
