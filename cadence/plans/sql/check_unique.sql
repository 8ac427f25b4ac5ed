-- Repeated non-NULL staged primary keys.
SELECT 'stg_artists' AS model, 'artist_id' AS column_name, trim(artist_id, ' ') AS value, count(*)::BIGINT AS value_count
FROM artists WHERE artist_id IS NOT NULL GROUP BY trim(artist_id, ' ') HAVING count(*) > 1
UNION ALL
SELECT 'stg_tracks', 'track_id', trim(track_id, ' '), count(*)::BIGINT
FROM tracks WHERE track_id IS NOT NULL GROUP BY trim(track_id, ' ') HAVING count(*) > 1
