-- One row per natural key with the smallest engagement id.
SELECT min(engagement_id) AS engagement_id, listener_id, track_id, event_timestamp, event_type, count(*)::BIGINT AS row_count
FROM engagement_events GROUP BY listener_id, track_id, event_timestamp, event_type
