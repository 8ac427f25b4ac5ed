-- Distinct raw artist ids on tracks with no exactly equal artist row.
SELECT count(DISTINCT t.artist_id)::BIGINT AS missing_artist_ids
FROM tracks t
WHERE t.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = t.artist_id)
