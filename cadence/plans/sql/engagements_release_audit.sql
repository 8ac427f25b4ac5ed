-- Engagement time range on known tracks and pre-release actions.
SELECT min(e.event_timestamp) AS min_event_date,
       max(e.event_timestamp) AS max_event_date,
       coalesce(sum(CASE WHEN CAST(e.event_timestamp AS DATE) < t.release_date THEN 1 ELSE 0 END), 0)::BIGINT AS events_before_release
FROM engagement_events e JOIN tracks t ON e.track_id = t.track_id
