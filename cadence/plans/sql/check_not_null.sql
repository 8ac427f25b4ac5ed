-- Staged rows with a NULL in a tested column, one row per (column, row).
WITH a AS (
  SELECT trim(artist_id, ' ') AS artist_id, trim(artist_name, ' ') AS artist_name, trim(genre, ' ') AS genre,
         signed_date, lower(trim(artist_status, ' ')) AS artist_status FROM artists
), t AS (
  SELECT trim(track_id, ' ') AS track_id, trim(artist_id, ' ') AS artist_id, trim(track_name, ' ') AS track_name,
         duration_ms, release_date FROM tracks
)
SELECT 'stg_artists' AS model, 'artist_id' AS column_name, artist_id AS row_id FROM a WHERE artist_id IS NULL
UNION ALL SELECT 'stg_artists', 'artist_name', artist_id FROM a WHERE artist_name IS NULL
UNION ALL SELECT 'stg_artists', 'genre', artist_id FROM a WHERE genre IS NULL
UNION ALL SELECT 'stg_artists', 'signed_date', artist_id FROM a WHERE signed_date IS NULL
UNION ALL SELECT 'stg_artists', 'artist_status', artist_id FROM a WHERE artist_status IS NULL
UNION ALL SELECT 'stg_tracks', 'track_id', track_id FROM t WHERE track_id IS NULL
UNION ALL SELECT 'stg_tracks', 'artist_id', track_id FROM t WHERE artist_id IS NULL
UNION ALL SELECT 'stg_tracks', 'track_name', track_id FROM t WHERE track_name IS NULL
UNION ALL SELECT 'stg_tracks', 'duration_ms', track_id FROM t WHERE duration_ms IS NULL
UNION ALL SELECT 'stg_tracks', 'release_date', track_id FROM t WHERE release_date IS NULL
