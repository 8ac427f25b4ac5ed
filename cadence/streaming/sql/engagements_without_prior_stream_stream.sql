-- Final result of the continuous audit: engagements with no play of the track by the listener at or before them.
SELECT e.engagement_id, e.listener_id, e.track_id, e.event_timestamp, e.event_type
FROM engagement_events e
WHERE NOT EXISTS (
  SELECT 1 FROM stream_events s
  WHERE s.listener_id = e.listener_id AND s.track_id = e.track_id
    AND s.stream_timestamp <= e.event_timestamp)
