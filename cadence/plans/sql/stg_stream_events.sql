-- Staged plays: trimmed platform, normalised source, unknown country and device.
SELECT stream_id, listener_id, track_id, stream_timestamp, ms_played,
       trim(streaming_platform, ' ') AS streaming_platform,
       CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'unknown' ELSE country END AS country,
       lower(trim(stream_source, ' ')) AS stream_source,
       CASE WHEN device_type IS NULL OR trim(device_type, ' ') = '' THEN 'unknown' ELSE device_type END AS device_type
FROM stream_events
