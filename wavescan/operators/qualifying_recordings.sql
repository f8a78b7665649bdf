-- Verdict and qualified time per (file, label) of accepted files.
-- begins with: decoded_messages
SELECT file, wave_label, verdict, qualified_us FROM summary
