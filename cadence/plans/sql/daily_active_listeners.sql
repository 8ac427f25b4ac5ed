-- Distinct non-empty listeners and plays per calendar day.
SELECT CAST(stream_timestamp AS DATE) AS play_date,
       count(DISTINCT CASE WHEN trim(listener_id, ' ') <> '' THEN listener_id END)::BIGINT AS active_listeners,
       count(*)::BIGINT AS plays
FROM stream_events WHERE stream_timestamp IS NOT NULL GROUP BY 1
