-- Key health and missing values over raw engagements.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT engagement_id)::BIGINT AS distinct_engagement_ids,
       coalesce(sum(CASE WHEN engagement_id IS NULL OR trim(engagement_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_engagement_ids,
       coalesce(sum(CASE WHEN listener_id IS NULL OR trim(listener_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_listener_ids,
       coalesce(sum(CASE WHEN track_id IS NULL OR trim(track_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_track_ids,
       coalesce(sum(CASE WHEN event_timestamp IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_event_timestamps,
       coalesce(sum(CASE WHEN event_type IS NULL OR trim(event_type, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_event_types
FROM engagement_events
