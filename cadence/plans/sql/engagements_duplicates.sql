-- Natural-key groups of engagements with more than one row.
SELECT listener_id, track_id, event_timestamp, event_type, count(*)::BIGINT AS duplicate_count
FROM engagement_events
GROUP BY listener_id, track_id, event_timestamp, event_type
HAVING count(*) > 1
