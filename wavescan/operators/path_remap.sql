-- Paths remapped for the mount: first 'Z:' becomes '/Volumes', backslashes become '/'.
SELECT label, count,
       replace(CASE WHEN position('Z:' IN file) > 0
                    THEN substr(file, 1, position('Z:' IN file) - 1) || '/Volumes' || substr(file, position('Z:' IN file) + 2)
                    ELSE file END, '\', '/') AS file,
       file AS original_file
FROM wave_manifest
