-- Staged tracks: trimmed text, duration as a whole-number decimal.
SELECT trim(track_id, ' ') AS track_id, trim(artist_id, ' ') AS artist_id, trim(track_name, ' ') AS track_name,
       CAST(duration_ms AS DECIMAL(38,0)) AS duration_ms, release_date
FROM tracks
