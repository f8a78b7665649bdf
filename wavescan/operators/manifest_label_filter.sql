-- Catalogue rows of the default pressure label, matched exactly.
SELECT label, count, file
FROM wave_manifest
WHERE label = 'Unspecified Invasive Blood Pressure Waveform (P)'
