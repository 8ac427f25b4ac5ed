-- Distinct raw artist ids on campaigns with no exactly equal artist row.
SELECT count(DISTINCT c.artist_id)::BIGINT AS missing_artist_ids
FROM marketing_campaigns c
WHERE c.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = c.artist_id)
