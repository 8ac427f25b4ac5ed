-- Stored staging tables hold exactly one row per raw row.
SELECT 'stg_artists' AS table_name, count(*)::BIGINT AS row_count FROM artists
UNION ALL SELECT 'stg_tracks', count(*) FROM tracks
