-- Staged track rows whose artist id matches no staged artist.
SELECT trim(t.track_id, ' ') AS track_id, trim(t.artist_id, ' ') AS artist_id, trim(t.track_name, ' ') AS track_name,
       CAST(t.duration_ms AS DECIMAL(38,0)) AS duration_ms, t.release_date
FROM tracks t
WHERE t.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artists a WHERE trim(a.artist_id, ' ') = trim(t.artist_id, ' '))
