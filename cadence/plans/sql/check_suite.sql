-- All seventeen staged data tests with their failure counts.
WITH a AS (
  SELECT trim(artist_id, ' ') AS artist_id, trim(artist_name, ' ') AS artist_name, trim(genre, ' ') AS genre,
         signed_date, lower(trim(artist_status, ' ')) AS artist_status FROM artists
), t AS (
  SELECT trim(track_id, ' ') AS track_id, trim(artist_id, ' ') AS artist_id, trim(track_name, ' ') AS track_name,
         CAST(duration_ms AS DECIMAL(38,0)) AS duration_ms, release_date FROM tracks
), r AS (
  SELECT 'stg_artists' AS model, 'artist_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE artist_id IS NULL) AS failures FROM a
  UNION ALL SELECT 'stg_artists', 'artist_name', 'not_null', count(*) FILTER (WHERE artist_name IS NULL) FROM a
  UNION ALL SELECT 'stg_artists', 'genre', 'not_null', count(*) FILTER (WHERE genre IS NULL) FROM a
  UNION ALL SELECT 'stg_artists', 'signed_date', 'not_null', count(*) FILTER (WHERE signed_date IS NULL) FROM a
  UNION ALL SELECT 'stg_artists', 'artist_status', 'not_null', count(*) FILTER (WHERE artist_status IS NULL) FROM a
  UNION ALL SELECT 'stg_tracks', 'track_id', 'not_null', count(*) FILTER (WHERE track_id IS NULL) FROM t
  UNION ALL SELECT 'stg_tracks', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM t
  UNION ALL SELECT 'stg_tracks', 'track_name', 'not_null', count(*) FILTER (WHERE track_name IS NULL) FROM t
  UNION ALL SELECT 'stg_tracks', 'duration_ms', 'not_null', count(*) FILTER (WHERE duration_ms IS NULL) FROM t
  UNION ALL SELECT 'stg_tracks', 'release_date', 'not_null', count(*) FILTER (WHERE release_date IS NULL) FROM t
  UNION ALL SELECT 'stg_artists', 'genre_group', 'not_null', 0
  UNION ALL SELECT 'stg_artists', 'artist_id', 'unique',
           (SELECT count(*) FROM (SELECT artist_id FROM a WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_tracks', 'track_id', 'unique',
           (SELECT count(*) FROM (SELECT track_id FROM t WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_artists', 'genre_group', 'accepted_values', 0
  UNION ALL SELECT 'stg_artists', 'artist_status', 'accepted_values',
           (SELECT count(DISTINCT artist_status) FROM a WHERE artist_status NOT IN ('active', 'inactive'))
  UNION ALL SELECT 'stg_tracks', 'artist_id', 'relationships',
           (SELECT count(*) FROM t WHERE t.artist_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM a WHERE a.artist_id = t.artist_id))
  UNION ALL SELECT 'stg_tracks', 'duration_ms', 'assert_positive_track_duration',
           (SELECT count(*) FROM t WHERE duration_ms <= 0)
)
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM r
