-- Distinct raw track ids in engagements with no exactly equal track row.
SELECT count(DISTINCT e.track_id)::BIGINT AS unknown_track_ids
FROM engagement_events e
WHERE e.track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracks t WHERE t.track_id = e.track_id)
