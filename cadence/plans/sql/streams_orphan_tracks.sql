-- Distinct raw track ids in plays with no exactly equal track row.
SELECT count(DISTINCT s.track_id)::BIGINT AS missing_track_ids
FROM stream_events s
WHERE s.track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracks t WHERE t.track_id = s.track_id)
