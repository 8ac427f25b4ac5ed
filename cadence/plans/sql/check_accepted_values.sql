-- Staged statuses outside the accepted list (genre families are always accepted).
SELECT 'stg_artists' AS model, 'artist_status' AS column_name, lower(trim(artist_status, ' ')) AS value,
       count(*)::BIGINT AS value_count
FROM artists
WHERE artist_status IS NOT NULL AND lower(trim(artist_status, ' ')) NOT IN ('active', 'inactive')
GROUP BY lower(trim(artist_status, ' '))
